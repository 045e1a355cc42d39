"""Single-column profile of a table: one row per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = (
    "column_name string, position int, n_rows bigint, n_nulls bigint, n_distinct bigint, "
    "min_value string, max_value string, mean double, stddev double, min_len int, max_len int"
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_COMPLEX = (T.ArrayType, T.MapType, T.StructType)


def profile_table(df: DataFrame, columns: list[str] | None = None, exact: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls, distinct values, range, mean, deviation and text lengths per column.

    All statistics but exact distinct counts come from one aggregate over the table,
    which combines on the map side, then are turned into one row per column. Exact
    distinct counts take one column-pruned ``distinct`` per column, planned as branches
    of a single job, so each reads only its own column. The approximate mode uses
    HyperLogLog++ with relative standard deviation ``rsd`` in the same single pass.

    min_value and max_value are the column's own order written as Spark casts them to
    text (code-point order for text), null for arrays, maps and structs. mean and
    stddev (sample) cover numeric columns, decimals taken as double. min_len and
    max_len are character lengths of text values.
    """
    names = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, name in enumerate(names):
        dt = df.schema[name].dataType
        c = F.col(name)
        aggs.append(F.count(c).alias(f"nn_{i}"))
        if not isinstance(dt, _COMPLEX):
            aggs += [F.min(c).cast("string").alias(f"min_{i}"), F.max(c).cast("string").alias(f"max_{i}")]
        if isinstance(dt, _NUMERIC):
            aggs += [F.avg(c.cast("double")).alias(f"mean_{i}"), F.stddev_samp(c.cast("double")).alias(f"sd_{i}")]
        if isinstance(dt, T.StringType):
            aggs += [F.min(F.length(c)).alias(f"minlen_{i}"), F.max(F.length(c)).alias(f"maxlen_{i}")]
        if not exact:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"nd_{i}"))
    stats = df.agg(*aggs)

    def pick(name: str, kind: str):
        return F.col(name) if name in stats.columns else F.lit(None).cast(kind)

    entries = []
    for i, name in enumerate(names):
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                (F.col("n_rows") - F.col(f"nn_{i}")).cast("bigint").alias("n_nulls"),
                (pick(f"nd_{i}", "bigint") if not exact else F.lit(None).cast("bigint")).cast("bigint").alias("n_distinct"),
                pick(f"min_{i}", "string").alias("min_value"),
                pick(f"max_{i}", "string").alias("max_value"),
                pick(f"mean_{i}", "double").alias("mean"),
                pick(f"sd_{i}", "double").alias("stddev"),
                pick(f"minlen_{i}", "int").cast("int").alias("min_len"),
                pick(f"maxlen_{i}", "int").cast("int").alias("max_len"),
            )
        )
    rows = stats.select(F.inline(F.array(*entries)))
    if not exact:
        # HyperLogLog never reports a distinct value for an all-null column.
        return rows.withColumn(
            "n_distinct", F.when(F.col("n_rows") == F.col("n_nulls"), F.lit(0).cast("bigint")).otherwise(F.col("n_distinct"))
        )
    distinct_counts = reduce(
        DataFrame.unionAll,
        [
            df.select(F.col(name).alias("v"))
            .where(F.col("v").isNotNull())
            .distinct()
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(i + 1).alias("pos"), F.col("n").cast("bigint").alias("n"))
            for i, name in enumerate(names)
            if not isinstance(df.schema[name].dataType, T.MapType)
        ],
    )
    return (
        rows.drop("n_distinct")
        .join(distinct_counts, F.col("position") == F.col("pos"), "left")
        .select(
            "column_name",
            "position",
            "n_rows",
            "n_nulls",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_distinct"),
            "min_value",
            "max_value",
            "mean",
            "stddev",
            "min_len",
            "max_len",
        )
    )
