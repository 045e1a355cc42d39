"""The trie of conversations that begin alike, with what could be saved by sharing their starts.

Every distinct sequence of first turns is a node. A node's own numbers follow from grouping the
turns by a digest of everything up to them. Sums over whole subtrees come from the branching:

* Nodes with the same members form a chain without branches and become one link. The links on a
  conversation's way are its path, which is short however long the conversation is, because a
  path with many links needs as many other conversations that leave it.
* Distinct paths are sorted. What neighbours have in common at the start is an edge between them.
* Taken from the deepest edge up, a union-find structure merges neighbours into components, and
  every merge is a branching node with the sums of what it joins.
* Each run of sorted paths gives such a forest. Its nodes, contracted to one row per link, are
  added up with those of the other runs, which merges the forests across their boundaries.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import saved

#: Links on the paths that one forest holds; bounds the memory of a task only.
RUN = 300_000

STEPS = "conv_id long, depth long, node binary, chars long, before long, last boolean"


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: digest of all turns so far, characters of the
    last of them and of those before it, and whether the conversation ends there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = zip(*(c.split() for c in STEPS.split(", ")))
        kinds = [{"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[t] for t in types]
        held = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            out = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or conv != held[0]:
                    if held:
                        out.append((*held, True))
                    held = (conv, 0, b"", 0, 0)
                if role is not None:
                    out.append((*held, False))
                    _, depth, node, chars, before = held
                    # A role's length keeps role and text apart.
                    node = hashlib.blake2b(node + f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                    held = (conv, depth + 1, node, len(text), before + chars)
            yield batch_of(out)
        if held:
            yield batch_of([(*held, True)])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    told = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"), F.lit(1).alias("kind"))
    opening = conversations.select(F.col("conv_id").cast("long")).unionByName(told.select("conv_id")).distinct()
    both = told.unionByName(opening.withColumn("kind", F.lit(0)), allowMissingColumns=True).where("conv_id is not null")
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, STEPS)


def _shared(a: list, b: list) -> int:
    """Number of links at the start that two paths have in common."""
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    return k


def forest(paths: list[list[tuple[int, int]]], leaf: list[int], saving: dict) -> dict[tuple[int, int], tuple[int, int]]:
    """Leaves and savings below every link of some sorted distinct paths.

    ``leaf`` is 1 for a path that no other one continues. ``saving`` has what links save by
    themselves, where this run accounts for it.
    """
    parent = list(range(len(paths)))
    depth = [len(p) for p in paths]  # links of its path that a component has yet to climb
    sums = [(n, 0) for n in leaf]
    found = {}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def climb(i: int, to: int) -> None:
        for k in range(depth[i] - 1, to - 1, -1):
            link = paths[i][k]
            sums[i] = (sums[i][0], sums[i][1] + saving.get(link, 0))
            found[link] = sums[i]
        depth[i] = to

    edges = [(_shared(a, b), i) for i, (a, b) in enumerate(zip(paths, paths[1:]))]
    for common, i in sorted(edges, key=lambda e: -e[0]):
        a, b = root(i), root(i + 1)
        climb(a, common)
        climb(b, common)
        parent[b] = a
        sums[a] = (sums[a][0] + sums[b][0], sums[a][1] + sums[b][1])
    for i in range(len(paths)):
        if parent[i] == i:
            climb(i, 0)
    return found


LINKS = "conv_id long, n_convs long, leaves long, saved long, branches long, above long"


def _subtrees(paths: DataFrame, links_held: int) -> DataFrame:
    """Sums below every link, from the sorted distinct paths, taken in runs of ``links_held``
    links. ``above`` is the smallest member of the link before."""

    def grown(run: list[tuple]) -> pa.RecordBatch:
        saving, branches, above = {}, defaultdict(int), {}
        ways, leaf = [], []
        for path, conv, n in run:
            way = [(link["least"], link["n"]) for link in path]
            for before, link, here in zip([None, *way], way, path):
                if link[0] == conv:  # each link is accounted for by its smallest member's path only
                    saving[link] = (link[1] - 1) * here["chars"]
                    if before:
                        branches[before] += 1
                        above[link] = before[0]
            ways.append(way)
            leaf.append(int(way[-1][1] == n))
        rows = [(*link, *s, branches[link], above.get(link)) for link, s in forest(ways, leaf, saving).items()]
        columns = zip(*rows) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in LINKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, links = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                links += len(row[0])
                if links >= links_held:
                    yield grown(held)
                    held, links = [], 0
        yield grown(held)

    ordered = paths.repartitionByRange("path").sortWithinPartitions("path")
    return ordered.select("path", "conv_id", "n").mapInArrow(run, LINKS).groupBy("conv_id", "n_convs").agg(
        *[F.sum(c).alias(c) for c in ("leaves", "saved", "branches")], F.max("above").alias("above")
    )


def _ends(ends: DataFrame) -> DataFrame:
    """Digest of the ascending numbers of the conversations that end in each link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, digest = None, None
        names = ["conv_id", "n_convs", "ends_sha256"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names)

        for batch in batches:
            done = []
            for least, n, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (least, n) != link:
                    if link:
                        done.append((*link, digest.hexdigest()))
                    link, digest = (least, n), hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield batch_of(done)
        if link:
            yield batch_of([(*link, digest.hexdigest())])

    ordered = ends.repartition("least", "n").sortWithinPartitions("least", "n", "conv_id")
    return ordered.select("least", "n", "conv_id").mapInArrow(run, "conv_id long, n_convs long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, links_held: int = RUN) -> DataFrame:
    """All nodes of the trie of conversations.

    ``turns`` has conv_id, turn, role and text; other columns are left out. ``conversations``
    adds the ids of conversations without turns, which belong to the root only. Turns are
    ordered by turn (null first), then role and text; null roles and texts count as empty. Rows
    without conv_id are left out. Without any conversation there is no node.

    Returns for each node conv_id (its smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (nodes without children in its subtree), saved_tokens (over
    the subtree, characters of each node's last text once for every member but one) and
    ends_sha256 (digest of the members that end there). ``links_held`` bounds the forest that a
    task builds at a time and doesn't change the result.
    """
    steps = saved(_steps(turns, conversations), "trie-steps")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"), F.first("depth").alias("depth"),
        F.first("chars").alias("chars"), F.first("before").alias("before"),
    )
    nodes = saved(nodes, "trie-nodes")
    placed = steps.select("conv_id", "node", "last", "chars", "depth").join(nodes.select("node", "least", "n"), "node")

    links = placed.groupBy("conv_id", "least", "n").agg(
        F.min("depth").alias("top"), F.sum("chars").alias("chars"), F.max("last").alias("last")
    )
    links = saved(links, "trie-links")
    # Members of a node get fewer on the way down, so the order of n is that of depth.
    link = F.struct((-F.col("n")).alias("order"), "least", "n", "chars")
    paths = links.groupBy("conv_id").agg(F.array_sort(F.collect_list(link)).alias("path"))
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))

    spans = nodes.groupBy(F.col("least").alias("conv_id"), F.col("n").alias("n_convs")).agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min("before").alias("start")
    )
    known = spans.join(_subtrees(distinct, links_held), ["conv_id", "n_convs"]).join(
        _ends(links.where("last")), ["conv_id", "n_convs"], "left"
    )
    whole = nodes.withColumnsRenamed({"least": "conv_id", "n": "n_convs"}).join(known, ["conv_id", "n_convs"])
    at_top, at_bottom = F.col("depth") == F.col("top"), F.col("depth") == F.col("bottom")
    return whole.select(
        "conv_id",
        "depth",
        F.when(at_top, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(at_bottom, F.col("branches")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("before") - F.col("start"))).alias("saved_tokens"),
        F.coalesce(F.when(at_bottom, F.col("ends_sha256")), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
