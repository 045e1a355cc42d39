"""Merges the small data files of a table's partitions into few large ones."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators.catalog import LakeTable, catalog_sync, current_schema
from lakeload.operators.writes import FILE_NUMBER, _partition_filter, _publish, _stage_dir, _write_plan, finish_pending_publishes
from lakeload.sources import fs


def data_files(spark: SparkSession, table: LakeTable, schema: StructType) -> DataFrame:
    """Rows of every data file that has any: partition columns, file and n."""
    rows = spark.read.schema(schema).option("basePath", table.path).parquet(table.path)
    return rows.groupBy(*table.partition_by, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))


def deal_rows(spark: SparkSession, table: LakeTable, schema: StructType, max_rows: int) -> tuple[list[dict], int, DataFrame | None]:
    """The partitions to rewrite, the number of their new files, and their rows with the number of
    the file that each is to end up in.

    A row's file follows from the rows before it: those of earlier files, which are counted, and its
    place in its own.
    """
    parts = list(table.partition_by)
    files = data_files(spark, table, schema)
    small = F.count_if(F.col("n") < max_rows / 2)
    loose = files.groupBy(*parts).agg(F.sum("n").alias("rows"), small.alias("small"), F.max("n").alias("largest"))
    loose = loose.where((F.col("small") > 1) | (F.col("largest") > max_rows)).orderBy(*parts).collect()
    if not loose:
        return [], 0, None
    affected = [{p: r[p] for p in parts} for r in loose]

    # Each partition gets the next numbers for its files; one row per partition.
    places, total = [], 0
    for r in loose:
        count = -(-r["rows"] // max_rows)
        places.append((*[r[p] for p in parts], r["rows"], count, total))
        total += count
    kinds = ", ".join(f"`{p}` {schema[p].dataType.simpleString()}" for p in parts)
    places = spark.createDataFrame(places, f"{kinds}, _rows long, _count long, _first long")
    before = Window.partitionBy(*parts).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.where(_partition_filter(affected, parts)).withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))

    rows = spark.read.schema(schema).option("basePath", table.path).parquet(table.path).where(_partition_filter(affected, parts))
    rows = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    # One row per data file; sending it to every task saves shuffling the rows.
    rows = rows.join(F.broadcast(before.select(F.col("file").alias("_file"), "_before")), "_file")
    same = [F.col(f"r.{p}").eqNullSafe(F.col(f"p.{p}")) for p in parts]
    place = F.floor((F.col("_before") + F.col("_index")) * F.col("_count") / F.col("_rows")) + F.col("_first")
    numbered = rows.alias("r").join(F.broadcast(places.alias("p")), same).select(
        *[F.col(f"r.{f.name}") for f in schema.fields], place.cast("int").alias(FILE_NUMBER)
    )
    return affected, total, numbered


def compact(spark: SparkSession, table: LakeTable, max_rows: int = 500_000, publish: bool = True) -> list[dict]:
    """Rewrite each partition that has a file of more than ``max_rows`` rows, or more than one
    with less than half as many, and return those partitions.

    Its rows keep their order and are dealt evenly over as few files as ``max_rows`` allows, so a
    second run finds nothing to do. The new content is staged with a plan before it replaces the
    old, so an interrupted run is finished by the next write or compaction.
    """
    finish_pending_publishes(spark, table)
    schema, parts = current_schema(spark, table), list(table.partition_by)
    if schema is None:
        return []
    if not parts:
        raise ValueError("only partitioned tables are compacted")
    affected, total, numbered = deal_rows(spark, table, schema, max_rows)
    if not affected:
        return []
    stage = _stage_dir(table)
    numbered.write.partitionBy(*parts).parquet(f"{stage}/data")
    plan = {"schema": json.loads(schema.json()), "affected": affected, "emptied": [], "files": total}
    _write_plan(spark, stage, plan)
    if publish:
        _publish(spark, table, stage, plan)
        fs.delete_own_dir(spark, stage)
        catalog_sync(spark, table, schema)
    return affected
