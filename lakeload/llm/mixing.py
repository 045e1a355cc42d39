"""Mixes sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled, repeatable order, over and over up to a
limit of passes. A document's virtual finish time is the number of tokens its source has
sent by then, divided by the source's weight. Serving documents in the order of these
times gives each source tokens in proportion to its weight; a source that runs out leaves
its share to the others. The mix ends when the token budget, the size of all documents, is
used up.

The virtual time at which that happens follows from the sources' sizes and weights alone,
so the queue is cut there without counting through it. A document is served when its
middle lies before the cut, which keeps each source within half a document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.tables import saved
from lakeload.llm.words import word_count

#: Of the 64 bits of the shuffle key, those that don't choose a document's block.
BLOCK_SHIFT = 52


def source_targets(sizes: DataFrame, passes: int = 3) -> DataFrame:
    """Weight, target and end of the mix for every source.

    ``sizes`` has one row per source with ``source`` and ``source_size``; it is far smaller
    than the documents, so ordering it in one task is fine. Weights are 1, 2, 3, repeating
    over the sources in code-point order, null last. ``target`` is the share of the total
    size by weight, at most ``passes`` times the source's own size; what is cut off goes to
    the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    s = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    s = s.withColumn("_cap", passes * F.col("source_size"))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The time at which the budget ends if just the sources before this one have run out.
    s = s.withColumn("_level", (F.sum("source_size").over(everything) - before) / left)
    fits = F.col("_cap") / F.col("weight") >= F.col("_level")
    # Sources run out in this order, so the first that doesn't run out has the right level.
    first = F.min(F.when(fits, F.struct("_place", "_level"))).over(everything)["_level"]
    s = s.withColumn("_place", F.row_number().over(order)).withColumn("ends_at", F.coalesce(first, F.lit(0.0)))
    target = F.least(F.col("_cap").cast("double"), F.col("ends_at") * F.col("weight"))
    return s.withColumn("target", target).drop("_cap", "_level", "_place")


def queue(docs: DataFrame, size: Column | None = None, passes: int = 3, seed: int = 0) -> DataFrame:
    """One row per document with its place in the mix.

    ``docs`` needs doc_id, source and text; a document's size is its number of words unless
    ``size`` gives another. Returns doc_id, source, size, source_size, weight, target,
    ``copies`` (how often the mix takes it, 0 to ``passes``), ``finish`` (virtual finish time
    of its first copy), ``round_time`` (time from one copy to the next) and ``taken`` (tokens taken).
    The order within a source depends on ``seed`` and the document ids only. Repeated rows
    are documents of their own. Documents without words take nothing.

    A source may hold most rows: its running totals are built from blocks of the shuffle
    order, each block sorted by itself.
    """
    sized = docs.select(
        "doc_id",
        "source",
        (word_count(F.col("text")) if size is None else size).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_key"),
    )
    name = {"_source": F.coalesce("source", F.lit("")), "_none": F.col("source").isNull()}
    sized = saved(sized, "mix-sizes").withColumns(name | {"_block": F.shiftright("_key", BLOCK_SHIFT)})
    blocks = sized.groupBy("_source", "_none", "_block").agg(F.sum("size").alias("_in_block"))
    earlier = Window.partitionBy("_source", "_none").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, passes).withColumns(name).drop("source")
    blocks = blocks.join(targets, ["_source", "_none"]).drop("_in_block")

    within = Window.partitionBy("_source", "_none", "_block").orderBy("_key", "size")
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    d = sized.withColumn("_sent", F.sum("size").over(within)).join(blocks, ["_source", "_none", "_block"])
    d = d.withColumn("_sent", F.col("_sent") + F.col("_before"))
    room = F.col("ends_at") * F.col("weight") - (F.col("_sent") - F.col("size") / 2)
    copies = F.least(F.lit(passes), F.greatest(F.lit(0), F.floor(room / F.col("source_size")) + 1))
    return d.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "weight",
        "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"),
        (F.col("_sent") / F.col("weight")).alias("finish"),
        (F.col("source_size") / F.col("weight")).alias("round_time"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def mixed(docs: DataFrame, passes: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row per copy taken, range-sorted by
    virtual finish time. Documents are matched to their place by doc_id; of rows that share
    an id, every one is taken as often as the first of them."""
    places = queue(docs, passes=passes, seed=seed).where("copies > 0")
    places = places.groupBy(F.col("doc_id").alias("_id")).agg(
        F.min_by(F.struct("copies", "finish", "round_time"), F.struct("finish", "size")).alias("_p")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("_p.copies") - 1)).alias("_pass")
    times = places.select("_id", "_p", every).select(
        "_id", (F.col("_p.finish") + F.col("_pass") * F.col("_p.round_time")).alias("_finish")
    )
    out = docs.join(times, docs["doc_id"].eqNullSafe(times["_id"]))
    return out.sort("_finish", "_id").select(*[docs[c] for c in docs.columns])
