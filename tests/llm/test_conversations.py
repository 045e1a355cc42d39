"""Conversation repair and prefix trie against plain versions. All turns are made up."""
import collections
import hashlib
import random
import re
from functools import cache

import pytest

from lakeload.llm import prefix_trie, turn_repair
from lakeload.llm.tables import ship_library

TURNS = "conv_id long, turn long, role string, text string, n long, pos string"


def in_order(rows):
    convs = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(r) for c, r in convs.items()}


@pytest.fixture(scope="module")
def turns(spark):
    ship_library(spark)
    rng = random.Random(4)
    rows = []
    for conv in range(300):
        for turn in range(rng.choice([0, 1, 2, 3, 4, 6, 9])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            if rng.random() < 0.6:
                role = ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "No!", "Why?", "Well. ", "so then", "", " \n", None, "Fine.", "Ok.", "Go!"])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, text, 1, "x"))
    rows += [(None, 1, "user", "Hi.", 1, "x"), (None, 2, "assistant", "Yes.", 1, "x")]
    rows += [(900, i, ("user", "assistant")[i % 7 % 2], f"Turn {i}.", 1, "x") for i in range(5000)]  # a long one
    return rows + rows[:4]


def cheapest(rows):
    """Edits and repaired turns by trying everything: the cheapest, then the first by letters."""
    rules = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, state, inserted=0):
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def add(cost, edit, then, out):
            ways.append((cost + then[0], edit + then[1], out + then[2]))

        if inserted < 2:
            for role in "ua":
                if role in rules[state]:
                    add(5, "I", best(i, role, inserted + 1), ((names[role], ""),))
        if i < len(rows):
            fault, role, text = rows[i]
            add(2, "D", best(i + 1, state), ())
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] in rules[state]:
                    add(more, "K", best(i + 1, role[:1]), ((role, text),))
                for new in "ua":
                    if new in rules[state]:
                        add(1 + more, "R", best(i + 1, new), ((names[new], text),))
        return min(ways, default=(10**9, "", ()))

    for i in range(len(rows), 0, -100):
        for state in rules:
            best(i, state)  # keeps the recursion shallow
    return best(0, "")


def test_repairs_are_the_cheapest(spark, turns):
    ids = [(c,) for c in [*range(300), None, 900, 901, 901]]
    got = turn_repair.repair_report(spark.createDataFrame(turns, TURNS).repartition(5), spark.createDataFrame(ids, "conv_id long"))
    want, convs = {}, in_order(turns)
    for conv in {c for c, in ids}:
        rows, seen, marked = convs.get(conv, []), set(), []
        for _, _, role, text in rows:
            blank, ends = not re.search(r"[^ \t-\r]", text), re.search(r"[.!?][ \t-\r]*\Z", text)
            fault = "blank" if blank else "duplicate" if (role, text) in seen else None if ends else "truncated"
            seen.add((role, text))
            marked.append((fault, role, text))
        cost, audit, out = cheapest(tuple(marked))
        numbers = {t for known, t, *_ in rows if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = collections.Counter(f for f, *_ in marked)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        want[conv] = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest)
    rows = got.collect()
    assert len(rows) == len(want)
    assert {r[0]: tuple(r[1:]) for r in rows} == want


def test_stretches_and_blocks_do_not_matter():
    rng = random.Random(5)
    single = turn_repair.tables()[0]
    for _ in range(500):
        digits, after = bytes(rng.randrange(10) for _ in range(rng.randint(0, 11))), rng.randrange(len(single))
        plain = after
        for digit in reversed(digits):
            plain = single[plain, digit]
        assert turn_repair.vector_before(digits, after) == plain


def plain_trie(convs):
    members = collections.defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[convs[conv][:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, those in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(those) - 1) * len(node[-1][1]) if node else 0
    for node, those in members.items():
        ends = ",".join(str(c) for c in those if len(convs[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield those[0], len(node), above, len(those), children[node], leaves[node], saved[node], digest


@pytest.mark.parametrize("run", [1, 7, 300_000])
def test_trie_equals_a_plain_one(spark, run):
    ship_library(spark)
    rng = random.Random(run)
    rows = []
    for conv in range(-3, 260):
        for turn in range(rng.choice([0, 1, 2, 2, 3, 5, 8])):
            rows.append((conv, turn if turn else None, rng.choice(["user", None, ""]), rng.choice(["a", "bb", "bb", "ü", None]), 1, "x"))
    rows += [(500 + c, t, "user", f"same {t}", 1, "x") for c in range(40) for t in range(30)]
    rows += [(None, 0, "user", "nobody's", 1, "x")] + rows[:3]
    ids = [(c,) for c in [*range(-3, 260), 999, None]]
    convs = {c: () for c, in ids if c is not None}
    convs |= {c: tuple((r, t) for _, _, r, t in v) for c, v in in_order(rows).items() if c is not None}
    expected = collections.Counter(plain_trie(convs))
    ids, turns = spark.createDataFrame(ids, "conv_id long"), spark.createDataFrame(rows, TURNS).repartition(4)
    got = prefix_trie.prefix_trie(turns, ids, links_held=run)
    assert collections.Counter(map(tuple, got.collect())) == expected


def test_empty_tables(spark):
    ship_library(spark)
    none, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(3,)], "conv_id long")
    nothing = hashlib.sha256().hexdigest()
    assert [tuple(r) for r in turn_repair.repair_report(none, ids).collect()] == [(3, 0, 0, 0, 0, 0, 0, "", nothing)]
    assert turn_repair.repair_report(none, ids.limit(0)).count() == 0
    assert [tuple(r) for r in prefix_trie.prefix_trie(none, ids).collect()] == [
        (3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())
    ]
    assert prefix_trie.prefix_trie(none, ids.limit(0)).count() == 0
