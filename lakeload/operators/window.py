"""Running totals that stay distributed when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: str,
    order_by: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group ordered by
    ``order_by``, up to and including the current row.

    ``bucket`` is a coarse, non-decreasing function of the ordering (for example the
    date when ordering by date then time). Rather than sorting each whole group in one
    task, the sum is split in two: a running sum within each (group, bucket), which is
    a small window, plus the total of all earlier buckets of the group, computed on the
    table of bucket totals (one row per group and bucket). A group holding a large
    share of the rows is then spread over as many tasks as it has buckets.
    """
    group_by = list(group_by)
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    within = Window.partitionBy(*group_by, bucket).orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial = df.withColumn("_within", F.sum(value).over(within))
    totals = df.groupBy(*group_by, bucket).agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*group_by).orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn("_before", F.sum("_bucket_total").over(before)).drop("_bucket_total")
    keys = [*group_by, bucket]
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in keys], "_before")
    on = F.lit(True)
    for c in keys:
        on = on & partial[c].eqNullSafe(F.col(f"_o_{c}"))
    joined = partial.join(offsets, on, "left").drop(*[f"_o_{c}" for c in keys])
    total: Column = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_within")
    return joined.withColumn(out, total).drop("_within", "_before")
