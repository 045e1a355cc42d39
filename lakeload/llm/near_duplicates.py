"""Finds groups of documents that share most of their five-word shingles, exactly.

Two shingle sets with a Jaccard similarity of at least 3/4 differ in at most a seventh of
their joint size. Shingles are hashed into more segments than there can be differences, so
some segment is the same in both sets, and its content serves as a key under which the two
meet. How many segments there are depends on a band of set sizes; sets near a band's edge
are also filed under a scheme for pairs across the edge.

Segments without shingles are worth nothing as keys, so each set checks what its segments
guarantee, and pays for more only where it must: first with the keys of every segment less
one shingle, which also catch a single difference, and last with every shingle. Keys that two
such sets need are the ones both of them file.

Documents under a key are compared with the one of them that comes first, and each document
begins with the very first that it meets under any key. Links join documents to components, and
only documents that are still apart from the first under a key are looked at again. So large
groups of copies cost about one comparison per document, not one per pair. What keeps unlike
documents together under a key is a passage that many share. Such segments are then given up:
the documents in question are filed under their rarest shingles instead, as many as a similar
set can't do without. Shingles of shared passages are told from rare ones by counting those of
some documents; any order finds every link, a good one just lets fewer documents meet. What is
still apart under a rare shingle is compared with the next document there, and what is left
after that pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.hashing import mix, word_hashes
from lakeload.llm.tables import saved

WORDS = 5
#: Smallest set size of every band.
BANDS = np.unique(np.ceil(2.5 ** np.arange(0, 40)).astype(np.int64))
#: Random bits of the sketches that rule pairs out, by powers of two from 64 up.
SKETCH_LEAST, SKETCH_MOST = 6, 15


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of consecutive texts, some texts at a time.

    Yields the number of the first text, the bounds of each text in the list of shingles,
    and the shingles' hashes, sorted within a text. A text with one to four words is one
    shingle; one without words has none.
    """
    for first, bounds, words, _ in word_hashes(texts):
        lengths = np.diff(bounds)
        grams = words.copy()
        for k in range(1, WORDS):
            grams[:-k] = mix(grams[:-k] + words[k:] * np.uint64(2 * k + 1))
        text = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(words)) - np.repeat(bounds[:-1], lengths)
        whole = place <= (lengths - WORDS)[text]
        for t in np.flatnonzero((lengths > 0) & (lengths < WORDS)):
            h = lengths[t : t + 1].astype(np.uint64)
            for w in words[bounds[t] : bounds[t + 1]]:
                h = mix(h * np.uint64(31) ^ w)
            grams[bounds[t]], whole[bounds[t]] = h[0], True
        text, grams = text[whole], grams[whole]
        order = np.lexsort((grams, text))
        text, grams = text[order], grams[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        yield first, np.searchsorted(text[new], np.arange(len(lengths) + 1)), grams[new]


def _schemes(size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The schemes that sets of these sizes are filed under: which sets, the number of the
    scheme, its segments, and the most differences that a partner there can have."""
    band = np.searchsorted(BANDS, size, "right") - 1
    base, edge, partner = BANDS[band], BANDS[band + 1], size * 4 // 3
    below = (base - 1) * 4 // 3  # largest partner of the sets under this band
    segments = lambda largest_pair: (largest_pair // 7 + 1) * 9 // 8 + 2
    for near, scheme, parts, other in (
        (size > 0, 2 * band, segments(2 * (edge - 1)), np.minimum(partner, edge - 1)),
        ((size > 0) & (partner >= edge), 2 * band + 1, segments(edge - 1 + (edge - 1) * 4 // 3), partner),
        ((size > 0) & (size <= below), 2 * band - 1, segments(base - 1 + below), base - 1),
    ):
        yield np.flatnonzero(near), scheme[near], parts[near], ((size + other) // 7)[near]


def keys(bounds: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sets, and the number of the set that files each."""
    size, out, owner = np.diff(bounds), [], []
    text = np.repeat(np.arange(len(size)), size)
    for sets, scheme, segments, most in _schemes(size):
        chosen = np.full(len(size), -1)
        chosen[sets] = np.arange(len(sets))
        at = chosen[text]
        mine, at = grams[at >= 0], at[at >= 0]
        segment = (mine >> np.uint64(20)) % segments[at].astype(np.uint64)
        slot = (np.cumsum(segments) - segments)[at] + segment.astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot, mine = slot[order], mix(mine[order] + np.uint64(7))
        begins = np.flatnonzero(np.diff(slot, prepend=-1))
        if not len(begins):
            continue
        sums, count = np.add.reduceat(mine, begins), np.diff(begins, append=len(slot))
        holder = at[order][begins]
        salt = mix((scheme[holder].astype(np.uint64) << np.uint64(32)) + segment[order][begins])
        out.append(mix(sums ^ salt))
        owner.append(sets[holder])
        # What full segments alone can't guarantee.
        full = np.bincount(holder, minlength=len(sets))
        short = full <= most
        less = np.repeat(short[holder] & (count > 1), count)
        out.append(mix((np.repeat(sums, count) - mine)[less] ^ np.repeat(salt, count)[less]))
        owner.append(sets[np.repeat(holder, count)[less]])
        worth = full + np.bincount(holder[count > 1], minlength=len(sets))
        last = np.repeat((worth <= most)[holder], count)
        out.append(mix(mine[last] + scheme[np.repeat(holder, count)[last]].astype(np.uint64)))
        owner.append(sets[np.repeat(holder, count)[last]])
    if not out:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(out), np.concatenate(owner)


def rare_keys(
    bounds: np.ndarray, grams: np.ndarray, common: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, one more than may be missing from a similar set, and
    the number of the set. ``common`` has the common shingles, sorted, and their counts."""
    size = np.diff(bounds)
    text, count = np.repeat(np.arange(len(size)), size), np.zeros(len(grams), np.int64)
    known, times = common
    if len(known):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        count = np.where(known[at] == grams, times[at], 0)
    order = np.lexsort((grams, count, text))
    place = np.arange(len(grams)) - np.repeat(bounds[:-1], size)
    chosen = place <= (size // 4)[text]
    return grams[order][chosen], text[chosen]


def _sketch(grams: np.ndarray) -> bytes:
    """Parity of the set's shingles in each of about two bits per shingle. Each difference
    between two sets changes one bit at most, so sketches never overstate differences."""
    bits = 1 << min(SKETCH_MOST, max(SKETCH_LEAST, int(2 * len(grams)).bit_length()))
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _least_differences(a: bytes, b: bytes) -> int:
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    short = min(len(x), len(y))  # a long sketch folds into a short one
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, short), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _summaries(docs: DataFrame) -> DataFrame:
    """row, doc_id, n (set size), digest of the set and sketch of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, grams in shingle_sets(batch.column(2)):
                here = slice(first, first + len(bounds) - 1)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(99)), dtype=np.uint64)])
                digest = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
                sketch = [_sketch(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[here], batch.column(1)[here], pa.array(np.diff(bounds)), pa.array(digest), pa.array(sketch)],
                    ["row", "doc_id", "n", "digest", "sketch"],
                )

    return docs.select("row", "doc_id", "text").mapInArrow(run, "row long, doc_id long, n long, digest long, sketch binary")


def _meetings(
    docs: DataFrame, parts: int, common: tuple[np.ndarray, np.ndarray] | None = None, bitmap: np.ndarray | None = None
) -> DataFrame:
    """gid, pivot and row: the documents that share a key, and the first of them. The keys are
    those of segments, or with ``common`` the rarest shingles. ``bitmap`` chooses documents.
    Documents that share several keys meet once.

    Keys travel packed: one value per batch of documents and part of the key space.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _near_rows(_held(batches, bitmap)):
            rows, found, owners, known = batch.column(0).to_numpy(), [], [], set()
            base = rows[0] >> 32 << 32
            for first, bounds, grams in shingle_sets(batch.column(1)):
                key, owner = keys(bounds, grams) if common is None else rare_keys(bounds, grams, common)
                # Copies within a batch file the same keys; the first one's are enough.
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(99)), dtype=np.uint64)])
                digest = (sums[bounds[1:]] - sums[bounds[:-1]]).tolist()
                new = np.array([not (d in known or known.add(d)) for d in digest])
                keep = new[owner] if len(owner) else np.zeros(0, bool)
                found.append(key[keep])
                owners.append((rows[owner[keep] + first] - base).astype(np.uint32))
            key, owner = np.concatenate(found or [np.empty(0, np.uint64)]), np.concatenate(owners or [np.empty(0, np.uint32)])
            part = (key >> np.uint64(48)).astype(np.int64) * parts >> 16
            order = np.argsort(part, kind="stable")
            key, owner, ends = key[order], owner[order], np.searchsorted(part[order], np.arange(parts + 1))
            some = np.flatnonzero(np.diff(ends))
            cut = lambda values: pa.array([values[ends[p] : ends[p + 1]].tobytes() for p in some], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array(np.full(len(some), base)), cut((key >> np.uint64(16)).astype(np.uint32)), cut(key.astype(np.uint16)), cut(owner)],
                ["part", "base", "high", "low", "owner"],
            )

    def meet(table: pa.Table) -> pa.Table:
        join = lambda name, kind: [np.frombuffer(b, kind) for b in table.column(name).to_pylist()]
        owners = join("owner", np.uint32)
        row = np.concatenate([o.astype(np.int64) + b for o, b in zip(owners, table.column("base").to_pylist())])
        key = np.concatenate(join("high", np.uint32)).astype(np.uint64) << np.uint64(16)
        key |= np.concatenate(join("low", np.uint16))
        order = np.argsort(key, kind="stable")
        key = key[order]
        same = key[1:] == key[:-1]
        met = np.append(same, False) | np.append(False, same)
        key, row = key[met], row[order][met]
        order = np.lexsort((row, key))
        key, row = key[order], row[order]
        once = np.ones(len(key), bool)
        once[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        key, row = key[once], row[once]
        begins = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        if not len(begins):
            return pa.table({c: pa.array([], pa.int64()) for c in ("gid", "pivot", "row")})
        count = np.diff(begins, append=len(key))
        gid = np.add.reduceat(mix(row.astype(np.uint64)), begins)  # the same for the same documents
        _, first = np.unique(gid, return_index=True)
        new = np.zeros(len(begins), bool)
        new[first] = True
        new = np.repeat(new & (count > 1), count)
        columns = np.repeat(gid.view(np.int64), count)[new], np.repeat(row[begins], count)[new], row[new]
        return pa.table(dict(zip(("gid", "pivot", "row"), columns)))

    packed = docs.select("row", "text", _slot()).mapInArrow(file, "part long, base long, high binary, low binary, owner binary")
    return packed.groupBy("part").applyInArrow(meet, "gid long, pivot long, row long").distinct()


def _possible(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """The distinct pairs ``a``, ``b`` that sizes and sketches don't rule out."""
    side = lambda name: summaries.select(F.col("row").alias(name), F.struct("n", "sketch").alias(f"_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, x, y = batch.columns
            keep = [7 * _least_differences(p, q) <= m for m, p, q in zip(n.to_pylist(), x.to_pylist(), y.to_pylist())]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    close = joined.where((4 * F.col("_a.n") >= 3 * F.col("_b.n")) & (4 * F.col("_b.n") >= 3 * F.col("_a.n")))
    return close.select("a", "b", F.col("_a.n") + F.col("_b.n"), "_a.sketch", "_b.sketch").toDF("a", "b", "n", "x", "y").mapInArrow(
        run, "a long, b long"
    )


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the upper half of the first column, the row, changes. A task may
    read several files, whose rows are far apart."""
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch.column(0).to_numpy() >> 32)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a < b:
                yield batch.slice(a, b - a)


SLOTS = 1 << 24


def _marks(rows: DataFrame) -> np.ndarray:
    """A bit map of fixed size with the hashes of ``rows``."""
    # One value per 64 slots, at most SLOTS / 64 rows.
    marks = rows.select(_slot().alias("s")).groupBy(F.expr("s div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(s % 64 as int)))").alias("bits")
    )
    marks, bitmap = marks.toPandas(), np.zeros(SLOTS // 64, np.int64)
    bitmap[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    return bitmap


def _slot() -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(SLOTS))


def _held(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None, inside: bool = True) -> Iterator[pa.RecordBatch]:
    """The rows that the bit map has, or with ``inside`` false the others, less their last
    column, the slot. It is right about the others, and lets some of them through as well."""
    for batch in batches:
        at = batch.column(batch.num_columns - 1).to_numpy()
        batch = batch.select(range(batch.num_columns - 1))
        yield batch if bitmap is None else batch.filter(pa.array(((bitmap[at // 64] >> (at % 64)) & 1 == 1) == inside))


def _common(docs: DataFrame, apart: DataFrame, share: int = 2, most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the commonest shingles among components that are ``apart``.

    Counts the shingles of one component in ``share``, and returns those above some count, the
    lowest for which there are ``most`` of them or fewer."""
    some = apart.where((F.col("row") == F.col("component")) & (F.pmod(F.xxhash64("row", F.lit(1)), F.lit(share)) == 0))
    bitmap = _marks(some.select("row").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches, bitmap):
            for _, _, grams in shingle_sets(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], ["gram"])

    counts = docs.select("text", _slot()).mapInArrow(run, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    counts = saved(counts.where("n > 1"), "common-shingles")
    tally = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()  # one row per different count
    enough = tally["n"][tally["count"].cumsum() <= most]
    if enough.empty:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    top = counts.where(F.col("n") >= int(enough.min())).toArrow()
    gram, n = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], n[order]


def _links(pairs: DataFrame, docs: DataFrame, spread: int = 16) -> DataFrame:
    """The pairs whose sets really are similar.

    The sets are made anew from the texts, for documents in a pair. Each travels to the first
    document of its pairs, whose own set goes ahead, once for each of ``spread`` shares of
    its partners.
    """

    bitmap = _marks(pairs.select(F.explode(F.array("a", "b")).alias("row")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches, bitmap):
            for first, bounds, grams in shingle_sets(batch.column(1)):
                cut = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(cut)], pa.array(cut, pa.binary())], ["row", "grams"])

    content = docs.select("row", "text", _slot()).mapInArrow(sets, "row long, grams binary")
    shared = pairs.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(spread)))
    to = shared.select(F.col("b").alias("row"), "a", "share").unionByName(
        shared.select(F.col("a").alias("row"), "a", "share").distinct()
    )
    sent = to.join(content, "row").repartition("a", "share").sortWithinPartitions("a", "share", F.col("row") != F.col("a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, own = None, None
        for batch in batches:
            out = []
            for row, a, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                if row == a:
                    pivot, own = a, grams
                elif a == pivot:
                    both = np.concatenate([own, grams])
                    both.sort(kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= 75 * (len(both) - common):
                        out.append((a, row))
            a, b = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return sent.select("row", "a", "grams").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``row`` and ``component`` (its smallest row) for all rows that have a link.

    Alternates two steps until nothing changes: every row hands its larger neighbours, then
    its smaller ones, to the smallest of them. Chains shrink by half each time.
    """
    edges, before = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = saved(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("row"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("row"), F.col("v").alias("component")).distinct()
    )


def _apart(met: DataFrame, found: DataFrame) -> DataFrame:
    """The meetings of documents that aren't all in one component, with ``component`` and
    ``first``, the component of the pivot."""
    placed = met.join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    groups = placed.groupBy("gid").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min(F.struct("row", "component"))["component"].alias("first")
    )
    return placed.join(groups.where("x != y").select("gid", "first"), "gid")


def _with_least(met: DataFrame) -> DataFrame:
    """Every document with the first of all that it meets."""
    return met.where("pivot != row").groupBy("row").agg(F.min("pivot").alias("a")).select("a", F.col("row").alias("b"))


def _with_pivot(apart: DataFrame) -> DataFrame:
    return apart.where("component != first").select(F.col("pivot").alias("a"), F.col("row").alias("b"))


def _with_next(apart: DataFrame) -> DataFrame:
    order = Window.partitionBy("gid").orderBy("row")
    pairs = apart.select("row", "component", F.lead(F.struct("row", "component")).over(order).alias("next"))
    return pairs.where("component != next.component").select(F.col("row").alias("a"), F.col("next.row").alias("b"))


def _all_pairs(apart: DataFrame) -> DataFrame:
    """Pairs of different components, but for those with a pivot."""
    rows = apart.where("row != pivot").select("gid", "row", "component")
    pairs = rows.toDF("gid", "a", "x").join(rows.toDF("gid", "b", "y"), "gid")
    return pairs.where("a < b and x != y").select("a", "b")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each ``row``, written once. Numbers depend on how a scan is
    split, which may change from one job to the next, so they are never made a second time."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when their sets of distinct five-word shingles have a Jaccard similarity
    of 3/4 or more; capitals A to Z count as small letters. ``component_id`` is the smallest
    doc_id that links lead to. Texts of one to four words are a single shingle; null and
    blank texts have none and stay alone. Repeated rows and rows that share an id are
    documents of their own. Documents without an id keep a null component unless linked.
    """
    whole = _placed(_numbered(docs.select(F.col("doc_id").cast("long"), "text")))
    least = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return whole.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest id from each group of near duplicates."""
    numbered = _numbered(docs)
    whole = _placed(numbered.select("row", F.col("doc_id").cast("long"), "text"))
    first = whole.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    gone = saved(whole.join(first, "component").where("row != first").select("row"), "left-out")
    # Only what the bit map can't clear has to be moved for the join.
    bitmap, told = _marks(gone), numbered.select("*", _slot())
    clear = told.mapInArrow(lambda batches: _held(batches, bitmap, inside=False), numbered.schema)
    doubtful = told.mapInArrow(lambda batches: _held(batches, bitmap), numbered.schema)
    return clear.unionByName(doubtful.join(gone, "row", "left_anti")).drop("row")


def _placed(docs: DataFrame) -> DataFrame:
    """row, doc_id, n and component (a row) of all documents, from row, doc_id and text."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summaries = saved(_summaries(docs), "shingle-summaries")
    met = saved(_meetings(docs, parts), "meetings")
    some = summaries.where("n > 0")
    copies = some.groupBy("digest", "n").agg(F.min("row").alias("a")).join(some, ["digest", "n"])
    copies = copies.where("a != row").select("a", F.col("row").alias("b"))

    pairs = saved(_possible(_with_least(met), some), "pairs")
    links = saved(_links(pairs, docs).unionByName(copies), "links")
    found = saved(components(links), "components")

    def compare(pairs: DataFrame) -> None:
        nonlocal links, found
        pairs = saved(_possible(pairs, some), "pairs")
        if not pairs.isEmpty() and not (more := saved(_links(pairs, docs), "links")).isEmpty():
            links = links.unionByName(more)
            found = saved(components(links), "components")

    compare(_with_pivot(_apart(met, found)))
    apart = saved(_apart(met, found), "apart")
    if not apart.isEmpty():
        bitmap = _marks(apart.select("row"))
        met = saved(_meetings(docs, parts, _common(docs, apart), bitmap), "meetings")
        for choose in (_with_pivot, _with_next, _all_pairs):
            compare(choose(_apart(met, found)))

    return summaries.join(found, "row", "left").select(
        "row", "doc_id", "n", F.coalesce("component", "row").alias("component")
    )
