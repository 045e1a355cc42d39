"""Register lake tables in the Spark catalog and keep the entries current."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeload.sources import fs


@dataclass(frozen=True)
class LakeTable:
    """A Parquet lake table: where it lives, its catalog name and its layout.

    ``keys`` identify a row for upserts and deletes; ``order_by`` decides which version
    of a key wins; ``tie_break`` settles equal ``order_by`` values deterministically;
    ``partition_by`` names the partition columns (one folder level each).
    """

    path: str
    name: str
    database: str = "default"
    keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = field(default=())

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    @property
    def staging_root(self) -> str:
        return self.path.rstrip("/") + ".staging"


class SchemaChangeRejected(ValueError):
    """A write would change the type of an existing column."""


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def table_location(spark: SparkSession, table: LakeTable) -> str | None:
    if not spark.catalog.tableExists(f"{table.database}.{table.name}"):
        return None
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {table.qualified}")
        .where(F.col("col_name") == "Location")
        .select("data_type")
        .collect()
    )
    return rows[0][0] if rows else None


def files_schema(spark: SparkSession, table: LakeTable) -> StructType | None:
    """Schema of the data files under the table path, merged across files, with the
    partition columns as text (so '007' stays '007'); None when there are no files."""
    if not fs.has_data_files(spark, table.path):
        return None
    data = (
        spark.read.option("mergeSchema", "true")
        .option("recursiveFileLookup", "true")
        .parquet(table.path)
        .schema
    )
    fields = [f for f in data.fields if f.name not in table.partition_by]
    fields += [StructField(p, StringType(), True) for p in table.partition_by]
    return StructType(fields)


def current_schema(spark: SparkSession, table: LakeTable) -> StructType | None:
    """The table's schema: its catalog entry when that points at the table path,
    otherwise what its files hold."""
    loc = table_location(spark, table)
    if loc is not None and loc.rstrip("/") == fs.qualify(spark, table.path).rstrip("/"):
        return spark.table(table.qualified).schema
    return files_schema(spark, table)


def evolve_schema(current: StructType | None, incoming: StructType, partition_by=()) -> StructType:
    """The table schema after writing ``incoming``: existing columns keep their types
    and order, new columns are added as nullable before the partition columns. A
    changed type is rejected before anything is written."""
    if current is None:
        data = [f for f in incoming.fields if f.name not in partition_by]
        parts = [incoming[p] for p in partition_by]
        return StructType([StructField(f.name, f.dataType, True) for f in data + parts])
    have = {f.name: f for f in current.fields}
    for f in incoming.fields:
        if f.name in have and have[f.name].dataType != f.dataType:
            raise SchemaChangeRejected(
                f"column {f.name} is {have[f.name].dataType.simpleString()} in the table "
                f"but {f.dataType.simpleString()} in the batch"
            )
    data = [f for f in current.fields if f.name not in partition_by]
    data += [StructField(f.name, f.dataType, True) for f in incoming.fields if f.name not in have]
    parts = [have[p] if p in have else incoming[p] for p in partition_by]
    return StructType(data + [StructField(p.name, p.dataType, True) for p in parts])


def catalog_sync(spark: SparkSession, table: LakeTable, schema: StructType | None = None) -> None:
    """Make the table at ``table.path`` queryable as ``database.name``.

    Creates the database and an external Parquet table over the path when absent;
    re-points an entry that names another path; adds new nullable columns; rejects a
    changed column type; then lists the partitions present on storage (dropping
    entries of partitions that are gone) and refreshes cached metadata. Works the
    same from a fresh session whose catalog has never seen the table.
    """
    if schema is None:
        schema = files_schema(spark, table)
        if schema is None:
            raise ValueError(f"no schema given and no data files under {table.path}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(table.database)}")
    location = fs.qualify(spark, table.path).rstrip("/")
    existing = table_location(spark, table)
    if existing is not None and existing.rstrip("/") != location:
        spark.sql(f"DROP TABLE {table.qualified}")
        existing = None
    if existing is None:
        parts = ""
        if table.partition_by:
            parts = " PARTITIONED BY (" + ", ".join(quote_ident(p) for p in table.partition_by) + ")"
        spark.sql(
            f"CREATE TABLE {table.qualified} ({_ddl(schema)}) USING parquet{parts} "
            f"LOCATION {sql_literal(location)}"
        )
    else:
        known = spark.table(table.qualified).schema
        have = {f.name: f for f in known.fields}
        for f in schema.fields:
            if f.name in have and have[f.name].dataType != f.dataType:
                raise SchemaChangeRejected(f"column {f.name} changes type")
        new = [f for f in schema.fields if f.name not in have]
        if new:
            spark.sql(f"ALTER TABLE {table.qualified} ADD COLUMNS ({_ddl(StructType(new))})")
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {table.qualified} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {table.qualified}")


def read_back(spark: SparkSession, table: LakeTable) -> DataFrame:
    """The table as the catalog serves it."""
    return spark.table(table.qualified)
