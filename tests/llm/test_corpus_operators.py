"""The corpus operators on small rows built here, against plain versions or round trips.

All texts are made up. Among them are nulls, blank texts, repeated rows and very long ones.
"""
import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import (
    chat, language_model, licences, mixing, near_duplicates, neighbours, packing, personal_data, quality, web_text,
)
from lakeload.llm.tables import ship_library

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(rng, n):
    return " ".join(rng.choice("the a of river stone walks sings over under green old house tree sun moon".split()) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [prose(rng, rng.randint(3, 120)) for _ in range(40)]
    near = [t.replace("river", "brook", 1) for t in base[:15]]
    odd = [None, "", " \n\t ", "one", "one", "One two  three\nfour", "one two three four", "Aa\x0bbb é ß 漢字", prose(rng, 9_000)]
    return base + near + base[:5] + odd + ["a b c d e f g h i j k\n" * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    ship_library(spark)
    rows = [(i if i != 7 else None, t, "en", (None, "s1", "s2", "s1")[i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    ship_library(spark)
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = collections.Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert collections.Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want
    assert near_duplicates.one_of_each(docs).count() == len(set(group))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_hold_when_scans_are_split_anew(spark, scratch_dir, monkeypatch):
    ship_library(spark)
    rng = random.Random(8)
    rows = [(i, prose(rng, 60)) for i in range(80)]
    copies = [(100 + i, t + " more") for i, t in rows[:40]]
    spark.createDataFrame(rows + copies, "doc_id long, text string").repartition(12).write.parquet(scratch_dir)
    d, conf, save = spark.read.parquet(scratch_dir), "spark.sql.files.maxPartitionBytes", near_duplicates.saved
    sizes = itertools.cycle(["1m", "128m"])

    def saved(df, label):
        out = save(df, label)
        spark.conf.set(conf, next(sizes))
        return out

    monkeypatch.setattr(near_duplicates, "saved", saved)
    try:
        left = sorted(r.doc_id for r in near_duplicates.one_of_each(d).collect())
    finally:
        spark.conf.unset(conf)
    assert left == list(range(80))


def test_keys_meet_for_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 100, 250, 800]:
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        for lost in {0, size // 8, size // 7, size // 4}:
            b = np.sort(np.concatenate([a[lost:], rng.integers(0, 2**63, max(0, size // 7 - lost), np.uint64)]))
            if len(b) and len(np.intersect1d(a, b)) >= 0.75 * len(np.union1d(a, b)):
                key, owner = near_duplicates.keys(np.array([0, len(a), len(a) + len(b)]), np.concatenate([a, b]))
                assert set(key[owner == 0]) & set(key[owner == 1]), (size, lost)


def test_documents_meet_once_however_many_keys_they_share(spark):
    ship_library(spark)
    text = prose(random.Random(4), 200)
    two = spark.createDataFrame([(1, text), (2, text + " more")], "row long, text string").repartition(1)
    met = [tuple(r) for r in near_duplicates._meetings(two, 8).collect()]
    assert {r[1:] for r in met} == {(1, 1), (1, 2)}
    assert len(met) == 2


def test_a_shared_passage_is_no_rare_key():
    rng = np.random.default_rng(5)
    passage, own = (rng.integers(0, 2**63, n, np.uint64) for n in (60, 40))
    common = np.sort(passage), np.full(60, 9)
    key, _ = near_duplicates.rare_keys(np.array([0, 100]), np.sort(np.concatenate([passage, own])), common)
    assert len(key) == 26 and set(key) <= set(own)


def test_quality_counts(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    weights = quality.gram_weights(docs, quality.trusted_sample(labels), buckets=512)
    got = quality.quality_rules(docs, weights)
    for r in got.collect():
        w = words(r.text)
        windows = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (r.text or "").split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (r.kept and r.base_failed)
    assert got.where("kept").count() == sum(r.kept for r in got.collect())
    none = quality.gram_weights(empty, quality.trusted_sample(labels.limit(0)), buckets=64)
    assert none == [0.0] * 64 and quality.quality_rules(empty, none).count() == 0


def test_quality_rejects_junk_only(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 60)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "#%&" for w in prose(rng, 60).split())) for i in range(5)]
    d = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    kept = {r.doc_id for r in quality.quality_rules(d, quality.gram_weights(d, trusted)).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_quality_tells_prose_from_its_words_in_another_order(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]

    def sentence(n):  # every word has three that may follow it
        at, out = rng.randrange(60), []
        for _ in range(n):
            out.append(vocabulary[at])
            at = (at * 7 + rng.choice((1, 5, 11))) % 60
        return out

    good = [sentence(80) for _ in range(80)]
    mixed = [rng.sample(words, len(words)) for words in good]
    rows = [(i, " ".join(words)) for i, words in enumerate(good + mixed)]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    score = {r.doc_id: r.llr for r in quality.quality_rules(d, quality.gram_weights(d, trusted)).collect()}
    assert min(score[i] for i in range(80)) > max(score[i] for i in range(80, 160))


def test_mix_comes_near_its_targets(docs, empty):
    rows = mixing.queue(docs).collect()
    total = sum(r.size for r in rows)
    assert total == sum(len(words(r.text)) for r in docs.collect())
    for source in (None, "s1", "s2"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6 and all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    assert sorted(map(str, mixing.queue(docs).collect())) == sorted(map(str, rows))
    assert mixing.mixed(docs).columns == docs.columns and mixing.queue(empty).count() == 0


def test_packing_is_exact(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    want = collections.Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            want[r.doc_id, k, at, len(part), zlib.crc32(part.tobytes())] += 1
    got = packing.packed_documents(docs, path, capacity).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in got) // capacity) + 1
    assert packing.packed_documents(empty, path).count() == 0


def test_sequences_hold_the_token_ids(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect())
    sequences = collections.defaultdict(list)
    parts = collections.defaultdict(list)
    for r in packing.packed_documents(docs.withColumn("doc_id", F.monotonically_increasing_id()), path, 256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, ids))
        parts[r.doc_id].append((r.piece, ids))
    assert sorted(sum((ids for _, ids in sorted(own)), []) for own in parts.values()) == want
    assert all(sum(len(ids) for o, ids in own if o < offset) == offset for own in sequences.values() for offset, _ in own)


def test_repacking_closes_gaps(spark):
    items = spark.range(4_000).select(F.col("id").alias("item"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 10).alias("length"))
    packed = packing.pack(items, capacity=100, per_partition=500)
    assert packed.count() == packed.select("item").distinct().count() == 4_000
    bound = packing.lower_bound(np.array([r.length for r in items.collect()]), 100)
    assert bound <= packed.select("sequence_id").distinct().count() <= 1.02 * bound


def test_personal_data_patterns():
    text = "mail a.b@c-d.example.com, x@y 10.0.0.255 1.2.3.999 card 4111 1111 1111 1111 not 4111 1111 1111 1112 +1 (988) 555-2485"
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a.b@c-d.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485"),
    ]
    assert personal_data.pattern_spans("a" * 50_000 + "@" + "1" * 50_000) == []


def test_tagger_learns_and_masks(spark, docs, empty):
    tagger = personal_data.train_tagger(docs)
    x, y = personal_data.labelled_windows([r.text for r in docs.collect()], 500, seed=5)
    marked = (y > 0) | (tagger.tag(x) > 0)
    assert (tagger.tag(x) == y)[marked].mean() > 0.8
    d = spark.createDataFrame([(1, "write to me@example.com now"), (2, "nothing here"), (3, None), (4, "")], "doc_id long, text string")
    assert [r.text for r in personal_data.masked(d, tagger).orderBy("doc_id").collect()] == ["write to <EMAIL> now", "nothing here", None, ""]
    # Invented numbers and addresses in forms that no fixed pattern covers.
    for value in ("0171 2345678", "(030) 1234567", "98765 43210", "4155552671", "müller@example.de"):
        text = f"call me on {value} today"
        assert (11, 11 + len(value)) in {(a, b) for a, _, b in personal_data.find_spans([text], tagger)[0][1]}, value
    got = {r.doc_id: r for r in personal_data.personal_data(d, tagger).collect()}
    assert got[1].spans == "email:9:23" and got[1].base_sha256 == hashlib.sha256(b"email:9:23").hexdigest()
    assert got[2].spans == got[3].spans == "" and personal_data.personal_data(empty, tagger).count() == 0


def test_language_model_beats_word_frequencies(spark, empty):
    rng, follow = random.Random(4), {"a": "b c", "b": "c", "c": "a d", "d": "a"}
    rows = []
    for i in range(300):
        w = ["a"]
        while len(w) < 30:
            w.append(rng.choice(follow[w[-1]].split()))
        rows.append((i, " ".join(w) + f" rare{i}"))
    d = spark.createDataFrame(rows + [(300, None), (301, "")], "doc_id long, text string")
    got = language_model.scored_documents(d).collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = collections.Counter(w for i, t in rows if not held(i) for w in [*words(t), None]) + collections.Counter(
        None for i in (300, 301) if not held(i)
    )
    n, v = sum(counts.values()), len(counts)
    for r in got:
        w = [*words(dict(rows).get(r.doc_id)), None]
        base = sum(np.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(w), sum(counts[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
    assert language_model.scored_documents(empty).count() == 0


def test_chat_round_trip(spark):
    ship_library(spark)
    marks = ["### Assistant: ", "</turn>\n", "\\", "##", "#", ": ", "text", "\n", " ", "</", "é"]
    rng = random.Random(6)
    rows = []
    for conv in range(30):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "system", "tool: ###", None])
            rows.append((conv, turn, role, rng.choice([None, "".join(rng.choices(marks, k=9))])))
    d = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_chats(d)).collect()}
    for conv in range(30):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(learnt)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.read_back(chat.format_chats(d.limit(0))).count() == 0


def test_neighbours_reach_recall(spark):
    ship_library(spark)
    rng = np.random.default_rng(7)
    x = rng.standard_normal((1_500, 16))
    x[200:260] = x[200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9_000, None), (9_100, [0.0] * 16), (9_200, [float("nan")] * 16), (9_300, [1.0])]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert usable.count() == 1_500
    got = neighbours.nearest_neighbours(usable, usable.where("vec_id % 50 = 0"), shard_size=600).collect()
    hits = 0
    for q in range(0, 1_500, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1_500), far)) if i != q][:10]
        own = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        hits += len(set(best) & set(own))
        assert q != 200 or own == best
    assert hits >= 0.9 * 300
    assert neighbours.nearest_neighbours(usable.limit(0), usable.limit(0)).count() == 0


def test_main_text_of_a_page(spark):
    ship_library(spark)
    page = """<!doctype html><html><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div class="content post-{n}"><h2>Head &amp; line</h2><p>One <b>two
    three</b><br>four<p>five&nbsp;six &lt;b&gt;<script>if (a<b) {{ "</div>" }}</script><form>mail <input></form>
    <div class="comments"><p>A very long comment by a reader that is much longer than all of the text</p></div></div><footer>End</footer>"""
    rows = [(i, f"https://h{i % 2}.example.com/{i}", page.format(n=i)) for i in range(6)] + [(7, None, None), (8, "x", ""), (9, "y", "plain")]
    got = {r.page_id: r.text for r in web_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "Head & line\nOne two three four\nfive six <b>" for i in range(6)}, 7: "", 8: "", 9: "plain"}


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<div id="no-comments">{}</div>', '<form id="aspnetForm">{}</form>',
    '<div class="widget"><article>{}</article></div>', '<div class="sidebar"><main>{}</main></div>', '<div class="notice">{}</div>',
])
def test_main_text_survives_names_around_it(around):
    told = "A story that is told at some length, so that it is most of what the page says."
    page = web_text.parse(
        '<body><nav><a href="/">Home</a></nav>' + around.format(f"<p>{told}</p>") + '<div class="site-footer">The end</div></body>'
    )
    assert web_text.text_at(page, web_text.best_path(page)) == told


def test_licences_are_found_in_other_words(spark):
    mit = dict((k, t) for k, t in licences.KNOWN if len(t) > 900)["MIT"]
    rows = [(1, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(" ", "\n", 30)), (2, "x\nReleased under the MIT licence"), (3, None), (4, mit + " more")]
    got = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.digests(spark)).collect()
    assert {r.doc_id: (r.licence, r.notices) for r in got} == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_only_the_copyright_statement_is_left_out(spark):
    mit = dict((k, t) for k, t in licences.KNOWN if len(t) > 900)["MIT"].replace("\n", " ").removeprefix("MIT License ")
    notice = "Licensed under the MIT License."
    texts = {
        f"Copyright 2020 Foo. {notice}": ("MIT", ["MIT"]),
        f"Copyright (c) 2019-2020 J. Doe, Foo Inc. and others {notice}": ("MIT", ["MIT"]),
        f"(c) 2019 Foo. © 2020 Bar Ltd. All rights reserved. {notice}": ("MIT", ["MIT"]),
        f"Copyright (c) 2020 Foo {mit}": ("MIT", ["MIT"]),
        f"MIT License Copyright (c) 2020 Foo {mit}": ("MIT", ["MIT"]),
        f"Copyright 2020 Foo. A story. {notice}": (None, []),
        f"Copyright 2020 Foo. A story.\n{notice}": (None, ["MIT"]),
        "Copyright 2020 " + "foo " * 20_000: (None, []),
    }
    d = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licence, r.notices) for r in licences.licence_scan(d, licences.digests(spark)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_full_licence_texts_are_known(spark):
    text = {k: t for k, t in reversed(licences.full_texts())}
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"]
    rows = [(k, text[k].replace("<year> <owner>", "2021, Some Body\nAll rights reserved.\n")) for k in names]
    d = spark.createDataFrame(rows, "doc_id string, text string")
    got = licences.licence_scan(d, licences.digests(spark)).collect()
    assert {r.doc_id: r.licence for r in got} == {k: k for k in names}
    assert "Neither the name" in text["BSD-3-Clause"] and len(text["GPL-3.0"]) > 30_000


def test_long_words_differ_wherever_they_do():
    import pyarrow as pa

    from lakeload.llm.hashing import word_hashes

    a, b, c = ("x" * at + "yz" + "x" * (9_000 - at) for at in (10, 10 + 4096, 10 + 8192))
    hashes = [h[0] for t in (a, b, c, a.upper()) for _, _, h, _ in word_hashes(pa.array([t]))]
    assert len(set(hashes)) == 3 and hashes[0] == hashes[3]


def test_commonest_words_are_those_above_a_count(spark):
    rows = [(language_model.END, 99), *[(i, 7) for i in range(1, 4)], *[(i, 5) for i in range(4, 9)], (9, 1)]
    counts = spark.createDataFrame(rows, "word long, n long")
    for most, expected in ((2, []), (3, [1, 2, 3]), (7, [1, 2, 3]), (8, list(range(1, 9))), (50, list(range(1, 10)))):
        assert language_model.commonest(counts, most)[0].tolist() == expected


LONG = "A long paragraph of prose that goes on for quite some while. " * 4


@pytest.mark.parametrize(
    "page,lines",
    [
        (f"<article><h1>Head</h1><div class=intro>In.</div><div class=body><p>{LONG}<p>{LONG}</div></article>", ["Head", "In.", LONG, LONG]),
        (f"<article><p>{LONG}<ul><li>{LONG * 3}</ul></article>", [LONG, LONG * 3]),
        (f"<article><p>Said:<blockquote>{LONG * 3}</blockquote><table><tr><td>{LONG}</table></article>", ["Said:", LONG * 3, LONG]),
        (f"<main><section class=a><p>{LONG * 2}</section><section class=b><p>{LONG}</section></main>", [LONG * 2, LONG]),
        (f'<div class=x><script src="a.js"/>code</script><script src=https://x.com/>code</script><p>{LONG}<p>< 3 items left', [LONG, "< 3 items left"]),
    ],
)
def test_articles_stay_whole(page, lines):
    parsed = web_text.parse(f"<html><body><nav><a href=x>Home</a></nav>{page}")
    assert web_text.text_at(parsed, web_text.best_path(parsed)) == "\n".join(x.strip() for x in lines)
