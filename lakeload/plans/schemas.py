"""Declared landing and target schemas: parsing and evolution checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.schemas import parse_record_schemas
from lakeload.sources.files import read_table


def parse_schema_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared record schema as its ordered columns with Spark types."""
    return parse_record_schemas(read_table(spark, tables_dir, "schema_files"))


def schema_changes(parsed: DataFrame) -> DataFrame:
    """Compare every newer target schema of a folder with its base ``target.avsc``.

    One row per candidate and column of base or candidate. Added nullable columns and
    columns made nullable are allowed; added required columns, removed columns, type
    changes and columns made required are not. ``candidate_ok`` says whether the whole
    candidate may be applied.
    """
    cols = parsed.where(F.col("error").isNull()).select(
        "schema_key",
        F.regexp_extract("schema_key", r"^(.*/)[^/]*$", 1).alias("folder"),
        F.regexp_extract("schema_key", r"([^/]*)$", 1).alias("file"),
        "column_name",
        "spark_type",
        "nullable",
    )
    base = cols.where(F.col("file") == "target.avsc").select(
        "folder", "column_name", F.col("spark_type").alias("base_type"), F.col("nullable").alias("base_nullable")
    )
    cand = cols.where(F.col("file").rlike(r"^target.*\.avsc$") & (F.col("file") != "target.avsc")).select(
        "folder",
        F.col("schema_key").alias("candidate_key"),
        "column_name",
        F.col("spark_type").alias("candidate_type"),
        F.col("nullable").alias("cand_nullable"),
    )
    pairs = cand.select("folder", "candidate_key").distinct().join(
        base.select("folder").distinct(), "folder"
    )
    base_side = pairs.join(base, "folder")
    cand_side = cand.join(pairs.select("candidate_key"), "candidate_key")
    both = base_side.join(cand_side.drop("folder"), ["candidate_key", "column_name"], "full_outer")
    change = (
        F.when(F.col("base_type").isNull() & F.col("cand_nullable"), "added_nullable")
        .when(F.col("base_type").isNull(), "added_required")
        .when(F.col("candidate_type").isNull(), "removed")
        .when(F.col("base_type") != F.col("candidate_type"), "type_changed")
        .when(F.col("base_nullable") & ~F.col("cand_nullable"), "made_required")
        .when(~F.col("base_nullable") & F.col("cand_nullable"), "made_nullable")
        .otherwise("same")
    )
    rows = both.select(
        "candidate_key", "column_name", "base_type", "candidate_type", change.alias("change")
    ).withColumn("allowed", F.col("change").isin("same", "added_nullable", "made_nullable"))
    ok = rows.groupBy("candidate_key").agg(F.min(F.col("allowed").cast("int")).alias("ok_int"))
    return rows.join(ok, "candidate_key").select(
        "candidate_key", "column_name", "base_type", "candidate_type", "change", "allowed",
        (F.col("ok_int") == 1).alias("candidate_ok"),
    )


def schema_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newer target schemas checked against their base target schema."""
    return schema_changes(parse_schema_files(spark, tables_dir))
