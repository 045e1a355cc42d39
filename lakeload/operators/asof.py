"""Totals of a table at each of many dates, from the validity intervals of its rows.

Counts and sums grow where an interval begins and shrink where it ends, so they are running totals
of changes. A maximum can't shrink that way. For it, time is cut into blocks of 1, 2, 4, ... dates;
an interval is made up of at most two blocks of each length, and a date lies in one. The greatest
value of each block is found first, and a date takes the greatest of its few blocks. Rows are never
joined with the dates on which they are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(history: DataFrame, dates: DataFrame, by: str, sums: dict[str, str], newest: str) -> DataFrame:
    """One row per date and value of ``by`` with valid rows: as_of_date, ``by``, n_rows, the sums
    and the greatest ``newest``.

    ``history`` has valid_from and valid_to (exclusive, null while valid), both among the dates
    of the single column ``as_of_date`` of ``dates``. ``sums`` maps result columns to the columns
    they add up, nulls left out.
    """
    listed = [r[0] for r in dates.select("as_of_date").distinct().orderBy("as_of_date").collect()]  # one per batch
    spark, levels = history.sparkSession, max(1, len(listed)).bit_length()
    days = spark.createDataFrame(list(enumerate(listed)), "i int, as_of_date date")
    at = lambda name: F.broadcast(days.select(F.col("i").alias(f"_{name}"), F.col("as_of_date").alias(name)))
    spans = history.join(at("valid_from"), "valid_from").join(at("valid_to"), "valid_to", "left")
    spans = spans.withColumn("_valid_to", F.coalesce("_valid_to", F.lit(len(listed))))

    zero = {name: F.coalesce(F.col(c), F.lit(0)) for name, c in sums.items()}
    change = lambda day, sign: spans.select(
        by, F.col(day).alias("i"), F.lit(sign).cast("long").alias("n_rows"), *[(v * sign).alias(n) for n, v in zero.items()]
    )
    names = ["n_rows", *sums]
    changes = change("_valid_from", 1).unionByName(change("_valid_to", -1)).groupBy(by, "i").agg(*[F.sum(n).alias(n) for n in names])
    grid = spans.select(by).distinct().select(by, F.explode(F.sequence(F.lit(0), F.lit(len(listed) - 1))).alias("i"))
    running = Window.partitionBy(by).orderBy("i")
    counted = grid.join(changes, [by, "i"], "left").select(by, "i", *[F.sum(F.coalesce(n, F.lit(0))).over(running).alias(n) for n in names])

    # The longest blocks that an interval [a, b) needs: of each length, one at its start if that
    # block is the second half of a longer one, and one at its end if that is a first half.
    def blocks(level):
        size = F.pow(F.lit(2), level).cast("int")
        a, b = F.ceil(F.col("_valid_from") / size), F.floor(F.col("_valid_to") / size)
        first = F.when((a % 2 == 1) & (a < b), a)
        last = F.when((b % 2 == 1) & (a + a % 2 < b), b - 1)
        return F.array(*[F.struct(level.alias("level"), x.cast("int").alias("block")) for x in (first, last)])

    every = F.sequence(F.lit(0), F.lit(levels))
    merged = spans.groupBy(by, "_valid_from", "_valid_to").agg(F.max(newest).alias(newest))
    needed = merged.select(by, newest, F.explode(F.flatten(F.transform(every, blocks))).alias("b")).where("b.block IS NOT NULL")
    greatest = needed.groupBy(by, "b.level", "b.block").agg(F.max(newest).alias(newest))
    lying = grid.select(by, "i", F.explode(every).alias("level")).withColumn("block", F.expr("cast(floor(i / pow(2, level)) as int)"))
    found = lying.join(greatest, [by, "level", "block"]).groupBy(by, "i").agg(F.max(newest).alias(newest))
    return counted.where("n_rows > 0").join(found, [by, "i"]).join(F.broadcast(days), "i").select("as_of_date", by, *names, newest)
