"""Landing-data readers: Parquet, CSV with a declared schema, and whole text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.sources import fs


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read every Parquet file under a landing root, or under each of several paths.

    Without a schema the files describe themselves and their schemas are merged, so
    files written before a column was added read that column as null. With a schema
    no footer merge is needed and columns bind by name.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(*([path] if isinstance(path, str) else path))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row and a declared schema.

    The header must name the declared columns (``enforceSchema=false``), so a file with
    swapped columns fails instead of silently binding by position, and any malformed
    row fails the read (``FAILFAST``). Extra reader options (``multiLine``, ``escape``,
    timestamp formats) pass through.
    """
    opts = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST", "sep": sep}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def read_whole_files(
    spark: SparkSession, root: str, folder: str = "", glob: str | None = None
) -> DataFrame:
    """One row per file under ``root/folder``: its path relative to ``root``, its
    modification time and its whole content decoded as UTF-8.

    Suited to small landing files that must be checked as a whole (header, line
    numbers); each file is read by one task.
    """
    base = fs.qualify(spark, root).rstrip("/") + "/"
    target = f"{root.rstrip('/')}/{folder}".rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(target)
    return files.select(
        F.when(F.col("path").startswith(base), F.substring(F.col("path"), len(base) + 1, 1 << 30))
        .otherwise(F.col("path"))
        .alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )
