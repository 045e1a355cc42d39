"""Write operations of a lake table: insert, bulk insert, upsert, delete, partition
overwrite and table overwrite, all copy-on-write over plain Parquet.

Copy-on-write here means: the unit of rewrite is a partition folder. An upsert or a
delete finds the partitions it touches, writes their new content to a staging folder
beside the table, records the list of partitions in a small plan file, and then
publishes: partitions with rows are replaced by a dynamic partition overwrite, and
partitions left empty are cleared by a static partition overwrite with no rows. If the
publish is interrupted, :func:`finish_pending_publishes` redoes it from the stage, so
the table ends as if nothing had happened. Untouched partitions keep their files.

One writer per table is assumed. Readers may see a partly published state while a
publish runs; there are no transactions or time travel.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeload.operators.catalog import (
    LakeTable,
    catalog_sync,
    current_schema,
    evolve_schema,
    quote_ident,
    sql_literal,
)
from lakeload.operators.latest import latest_per_key
from lakeload.session import unique_suffix
from lakeload.sources import fs


# In a stage whose plan has a number of "files": the file that each row is to end up in.
FILE_NUMBER = "_file_number"


@dataclass
class WriteResult:
    """What a write did: rows added, replaced or removed, and the partitions touched."""

    rows_written: int
    partitions_rewritten: list[dict] = field(default_factory=list)
    partitions_removed: list[dict] = field(default_factory=list)
    stage: str | None = None


def partition_layout(df: DataFrame, partition_by: Sequence[str], derive: dict[str, Column] | None = None) -> DataFrame:
    """Derive partition columns and cluster rows by them before a write.

    The rebalance hint lets adaptive execution shuffle rows so each task writes few
    partition folders, and split a partition holding a large share of the rows over
    several tasks instead of one.
    """
    if derive:
        df = df.withColumns(derive)
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


def _spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly to tasks, by a hash of their values (but for maps, which have none), so that a
    repeated task deals alike."""
    hashed = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return df.withColumn("_spread", F.xxhash64(*[quote_ident(c) for c in hashed])).hint("rebalance", "_spread").drop("_spread")


def _read_table(spark: SparkSession, table: LakeTable, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", table.path).parquet(table.path)


def _count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{unique_suffix()}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed(obs: Observation) -> int:
    return int(obs.get["rows"])


def write_insert(df: DataFrame, table: LakeTable, register: bool = True, laid_out: bool = False) -> WriteResult:
    """INSERT: append rows, creating the table on first use. No key lookup, so a
    repeated run appends the same rows again. Rows read from a table with the same
    partitions are ``laid_out`` already and need no shuffle."""
    spark = df.sparkSession
    finish_pending_publishes(spark, table)
    schema = evolve_schema(current_schema(spark, table), df.schema, table.partition_by)
    counted, obs = _count_rows(df if laid_out else partition_layout(df, table.partition_by), "insert")
    counted.write.mode("append").partitionBy(*table.partition_by).parquet(table.path)
    if register:
        catalog_sync(spark, table, schema)
    return WriteResult(_observed(obs))


def write_bulk_insert(
    df: DataFrame,
    table: LakeTable,
    sort_by: Sequence[str],
    max_rows_per_file: int,
    register: bool = True,
) -> WriteResult:
    """BULK_INSERT: a large first load into sorted, size-bounded files, no key check.

    Rows are range-partitioned on the partition and sort columns, so each task writes
    a contiguous slice, sorted within the task; ``maxRecordsPerFile`` rolls over to a
    new file at the row limit. Every file is therefore sorted and bounded.
    """
    spark = df.sparkSession
    finish_pending_publishes(spark, table)
    schema = evolve_schema(current_schema(spark, table), df.schema, table.partition_by)
    order = list(table.partition_by) + list(sort_by)
    laid = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in order]
    )
    counted, obs = _count_rows(laid, "bulk_insert")
    (
        counted.write.mode("append")
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .partitionBy(*table.partition_by)
        .parquet(table.path)
    )
    if register:
        catalog_sync(spark, table, schema)
    return WriteResult(_observed(obs))


def write_overwrite_partitions(
    df: DataFrame, table: LakeTable, register: bool = True, constant: Sequence[str] = ()
) -> WriteResult:
    """INSERT_OVERWRITE: replace exactly the partitions present in the batch.

    ``constant`` names partition columns that hold one value throughout the batch. Rows are not
    dealt to tasks by them, as that would bring all rows of an input task together again.

    Spark's dynamic partition overwrite writes the new files to its own staging folder
    and swaps in only the partitions that received rows, so every other partition
    keeps its files. An unpartitioned table is refused: use a table overwrite.
    """
    if not table.partition_by:
        raise ValueError("partition overwrite needs a partitioned table")
    spark = df.sparkSession
    finish_pending_publishes(spark, table)
    schema = evolve_schema(current_schema(spark, table), df.schema, table.partition_by)
    varying = [p for p in table.partition_by if p not in constant]
    laid = partition_layout(df, varying) if varying else _spread(df)
    counted, obs = _count_rows(laid, "overwrite_partitions")
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*table.partition_by)
        .parquet(table.path)
    )
    if register:
        catalog_sync(spark, table, schema)
    return WriteResult(_observed(obs))


def write_overwrite_table(df: DataFrame, table: LakeTable, register: bool = True) -> WriteResult:
    """INSERT_OVERWRITE_TABLE: replace the whole table with the batch.

    The batch is staged first and the table is overwritten from the stage, so a batch
    computed from the table itself is never read while its files are being replaced.
    No file of the earlier content survives.
    """
    spark = df.sparkSession
    finish_pending_publishes(spark, table)
    stage = f"{table.staging_root}/{unique_suffix()}"
    counted, obs = _count_rows(df, "overwrite_table")
    counted.write.mode("overwrite").partitionBy(*table.partition_by).parquet(f"{stage}/data")
    schema = evolve_schema(None, df.schema, table.partition_by)
    staged = spark.read.schema(schema).option("basePath", f"{stage}/data").parquet(f"{stage}/data")
    if table.partition_by:
        staged = partition_layout(staged, table.partition_by)
    staged.write.mode("overwrite").partitionBy(*table.partition_by).parquet(table.path)
    fs.delete_own_dir(spark, stage)
    if register:
        _replace_catalog_entry(spark, table, schema)
    return WriteResult(_observed(obs))


def _replace_catalog_entry(spark: SparkSession, table: LakeTable, schema: StructType) -> None:
    current = spark.catalog.tableExists(f"{table.database}.{table.name}")
    if current and spark.table(table.qualified).schema != schema:
        spark.sql(f"DROP TABLE {table.qualified}")
    catalog_sync(spark, table, schema)


# ----------------------------------------------------------------------------------
# Copy-on-write merge: staging, plan, publish


def _partition_dicts(rows, partition_by: Sequence[str]) -> list[dict]:
    return [{p: r[p] for p in partition_by} for r in rows]


def _partition_filter(partitions: list[dict], partition_by: Sequence[str]) -> Column:
    """Rows of the listed partitions. With one partition column this is an ``IN``
    list, which the scan prunes partitions by; otherwise an OR of equalities."""
    if len(partition_by) == 1:
        p = partition_by[0]
        values = [part[p] for part in partitions if part[p] is not None]
        cond = F.col(p).isin(*values) if values else F.lit(False)
        if any(part[p] is None for part in partitions):
            cond = cond | F.col(p).isNull()
        return cond
    cond = F.lit(False)
    for part in partitions:
        one = F.lit(True)
        for p in partition_by:
            v = part[p]
            one = one & (F.col(p).isNull() if v is None else (F.col(p) == F.lit(v)))
        cond = cond | one
    return cond


def _write_plan(spark: SparkSession, stage: str, plan: dict) -> None:
    fs.write_text(spark, f"{stage}/_plan.json", json.dumps(plan, default=str))


def _publish(spark: SparkSession, table: LakeTable, stage: str, plan: dict) -> None:
    """Replace the planned partitions of the table by the staged content."""
    schema = StructType.fromJson(plan["schema"])
    data = f"{stage}/data"
    if table.partition_by:
        if fs.has_data_files(spark, data):
            if "files" in plan:
                numbered = StructType([*schema.fields, StructField(FILE_NUMBER, IntegerType())])
                staged = spark.read.schema(numbered).option("basePath", data).parquet(data)
                staged = staged.repartitionById(plan["files"], F.col(FILE_NUMBER)).drop(FILE_NUMBER)
            else:
                staged = spark.read.schema(schema).option("basePath", data).parquet(data)
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*table.partition_by)
                .parquet(table.path)
            )
        catalog_sync(spark, table, schema)
        for part in plan["emptied"]:
            _clear_partition(spark, table, schema, part)
        if plan["emptied"]:
            spark.sql(f"REFRESH TABLE {table.qualified}")
    else:
        if fs.has_data_files(spark, data):
            staged = spark.read.schema(schema).parquet(data)
        else:
            staged = spark.createDataFrame([], schema)
        staged.write.mode("overwrite").parquet(table.path)
        catalog_sync(spark, table, schema)
    fs.write_text(spark, f"{stage}/_published", "")


def _clear_partition(spark: SparkSession, table: LakeTable, schema: StructType, part: dict) -> None:
    """Remove every row of one partition: a static partition overwrite with no rows."""
    spec = ", ".join(f"{quote_ident(p)} = {sql_literal(part[p])}" for p in table.partition_by)
    data_cols = [f for f in schema.fields if f.name not in table.partition_by]
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_ident(f.name)}" for f in data_cols)
    spark.sql(f"INSERT OVERWRITE TABLE {table.qualified} PARTITION ({spec}) SELECT {nulls} WHERE false")
    spark.sql(f"ALTER TABLE {table.qualified} DROP IF EXISTS PARTITION ({spec})")


def finish_pending_publishes(spark: SparkSession, table: LakeTable) -> list[str]:
    """Complete every staged merge of the table whose publish did not finish.

    A stage holds the full new content of the partitions it touches, so publishing it
    again is idempotent. Stages are published in the order they were created.
    """
    done = []
    for stage in fs.list_subdirs(spark, table.staging_root):
        text = fs.read_text(spark, f"{stage}/_plan.json")
        if text is None or fs.exists(spark, f"{stage}/_published"):
            continue
        plan = json.loads(text)
        _publish(spark, table, stage, plan)
        fs.delete_own_dir(spark, stage)
        done.append(stage)
    return done


def _stage_dir(table: LakeTable) -> str:
    # Stage names sort in creation order, so pending publishes are redone in order.
    import time

    return f"{table.staging_root}/{int(time.time() * 1000):015d}-{unique_suffix()}"


def write_upsert(
    batch: DataFrame,
    table: LakeTable,
    delete_when: Column | None = None,
    publish: bool = True,
) -> WriteResult:
    """UPSERT: copy-on-write merge of a batch by key.

    1. Any null key fails the write before the table is touched.
    2. The batch is reduced to one row per key (:func:`latest_per_key`).
    3. Stored keys of the batch are looked up by a semi join on key, partition and
       ordering columns only. A stored key is replaced unless the incoming ordering
       value is smaller (equal goes to the incoming row), so stale updates lose; a
       winning row matching ``delete_when`` removes the key; an absent key is inserted
       unless it is a delete. A key lives in one partition, so an update that changes
       the partition value moves the row.
    4. Affected partitions, the stored partitions of replaced keys plus those of new
       rows, get their new content written to a stage, then published.
    Only partition values are brought to the driver.
    """
    spark = batch.sparkSession
    finish_pending_publishes(spark, table)
    keys, parts, order = list(table.keys), list(table.partition_by), list(table.order_by)
    if not keys:
        raise ValueError("upsert needs keys")
    # Without ordering columns any two versions are equal, and the incoming one wins.
    version = F.struct(*[F.col(o) for o in order]) if order else F.lit(0)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    guarded = batch.where(
        F.when(null_key, F.raise_error(F.lit("null key in upsert batch"))).otherwise(F.lit(True))
    )

    current = current_schema(spark, table)
    schema = evolve_schema(current, batch.schema, parts)
    stage = _stage_dir(table)
    reduced = latest_per_key(guarded, keys, order, table.tie_break)
    is_delete = delete_when if delete_when is not None else F.lit(False)
    reduced.withColumn("_del", F.coalesce(is_delete, F.lit(False))).write.parquet(f"{stage}/batch")
    b = spark.read.parquet(f"{stage}/batch")

    if current is not None:
        target = _read_table(spark, table, schema)
        stored = target.select(
            *keys,
            *[F.col(p).alias(f"_s_{p}") for p in parts],
            version.alias("_s_ord"),
            F.lit(True).alias("_present"),
        )
        # One row per key, however often it is stored: its newest version decides, and all
        # partitions that hold it are affected.
        hits = (
            stored.join(b.select(*keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(
                F.max("_s_ord").alias("_s_ord"),
                F.collect_set(F.struct(F.lit(True).alias("_present"), *[F.col(f"_s_{p}") for p in parts])).alias("_stored"),
            )
        )
        decided = b.join(hits, keys, "left")
        win = F.col("_stored").isNull() | (version >= F.col("_s_ord"))
    else:
        place = ", ".join(["_present: boolean", *[f"_s_{p}: {schema[p].dataType.simpleString()}" for p in parts]])
        decided = b.withColumn("_stored", F.lit(None).cast(f"array<struct<{place}>>"))
        win = F.lit(True)
    decided = decided.withColumn("_win", win).withColumn("_present", F.col("_stored").isNotNull())
    decided.write.parquet(f"{stage}/decision")
    d = spark.read.parquet(f"{stage}/decision").where("_win")

    affected = _partition_dicts(d.where("not _del").select(*parts).distinct().collect(), parts)
    held = d.select(F.explode("_stored").alias("s")).select(*[F.col(f"s._s_{p}").alias(p) for p in parts])
    if parts:
        affected += _partition_dicts(held.distinct().collect(), parts)
    elif not held.isEmpty():
        affected.append({})
    unique_affected = []
    for a in affected:
        if a not in unique_affected:
            unique_affected.append(a)
    if current is not None and not unique_affected:
        fs.delete_own_dir(spark, stage)
        catalog_sync(spark, table, schema)
        return WriteResult(0)
    rows_written = d.where("_present or not _del").count()

    inserted = d.where(~F.col("_del")).select(*[F.col(f.name) if f.name in b.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    if current is not None and unique_affected:
        removed = d.where("_present").select(*keys)
        scope = target if not parts else target.where(_partition_filter(unique_affected, parts))
        kept = scope.join(removed, keys, "left_anti")
        content = kept.unionByName(inserted)
    else:
        content = inserted
    if parts:
        content = partition_layout(content, parts)
    content.write.mode("overwrite").partitionBy(*parts).parquet(f"{stage}/data")

    if parts:
        present_rows = []
        if fs.has_data_files(spark, f"{stage}/data"):
            present_rows = (
                spark.read.schema(schema).option("basePath", f"{stage}/data").parquet(f"{stage}/data")
                .select(*parts).distinct().collect()
            )
        present = _partition_dicts(present_rows, parts)
        emptied = [a for a in unique_affected if a not in present]
    else:
        present, emptied = [], []
    plan = {"schema": json.loads(schema.json()), "affected": unique_affected, "emptied": emptied}
    _write_plan(spark, stage, plan)
    result = WriteResult(rows_written, present, emptied, stage)
    if publish:
        _publish(spark, table, stage, plan)
        fs.delete_own_dir(spark, stage)
        result.stage = None
    return result


def write_delete(keys_df: DataFrame, table: LakeTable, publish: bool = True) -> WriteResult:
    """DELETE: remove every stored row whose key is in ``keys_df``, unconditionally.

    Only the partitions holding such keys are rewritten; partitions left empty are
    removed. A key that is not stored changes nothing, and an empty batch leaves the
    table as it is.
    """
    spark = keys_df.sparkSession
    finish_pending_publishes(spark, table)
    keys, parts = list(table.keys), list(table.partition_by)
    schema = current_schema(spark, table)
    if schema is None:
        return WriteResult(0)
    stage = _stage_dir(table)
    keys_df.select(*keys).where(" AND ".join(f"{quote_ident(k)} IS NOT NULL" for k in keys)).distinct().write.parquet(
        f"{stage}/keys"
    )
    k = spark.read.parquet(f"{stage}/keys")
    target = _read_table(spark, table, schema)
    hits = target.select(*keys, *parts).join(k, keys, "left_semi")
    summary = hits.groupBy(*parts).count().collect()
    rows_removed = sum(r["count"] for r in summary)
    affected = _partition_dicts(summary, parts)
    if rows_removed == 0:
        fs.delete_own_dir(spark, stage)
        catalog_sync(spark, table, schema)
        return WriteResult(0)
    scope = target if not parts else target.where(_partition_filter(affected, parts))
    content = scope.join(k, keys, "left_anti")
    if parts:
        content = partition_layout(content, parts)
    content.write.mode("overwrite").partitionBy(*parts).parquet(f"{stage}/data")
    if parts:
        present_rows = []
        if fs.has_data_files(spark, f"{stage}/data"):
            present_rows = (
                spark.read.schema(schema).option("basePath", f"{stage}/data").parquet(f"{stage}/data")
                .select(*parts).distinct().collect()
            )
        present = _partition_dicts(present_rows, parts)
        emptied = [a for a in affected if a not in present]
    else:
        present, emptied = [], []
    plan = {"schema": json.loads(schema.json()), "affected": affected, "emptied": emptied}
    _write_plan(spark, stage, plan)
    result = WriteResult(rows_removed, present, emptied, stage)
    if publish:
        _publish(spark, table, stage, plan)
        fs.delete_own_dir(spark, stage)
        result.stage = None
    return result


def write_replace_keys(rows: DataFrame, keys_df: DataFrame, table: LakeTable, publish: bool = True) -> WriteResult:
    """Copy-on-write replacement of a set of keys: every stored row whose key is in
    ``keys_df`` is removed and ``rows`` (the keys' new content, possibly none for a
    key) are written in their place.

    The partitions rewritten are those holding stored rows of the keys plus those of
    the new rows; partitions left empty are removed. Like an upsert, the content is
    staged with its plan before it is published.
    """
    spark = rows.sparkSession
    keys, parts = list(table.keys), list(table.partition_by)
    current = current_schema(spark, table)
    schema = evolve_schema(current, rows.schema, parts)
    stage = _stage_dir(table)
    keys_df.select(*keys).distinct().write.parquet(f"{stage}/keys")
    k = spark.read.parquet(f"{stage}/keys")
    counted, obs = _count_rows(rows, "replace_keys")
    counted.write.parquet(f"{stage}/rows")
    new_rows = spark.read.parquet(f"{stage}/rows")
    new_rows = new_rows.select(
        *[F.col(f.name) if f.name in new_rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    affected: list[dict] = []
    n_removed = 0
    if current is not None:
        target = _read_table(spark, table, schema)
        hits = target.select(*keys, *parts).join(k, keys, "left_semi")
        summary = hits.groupBy(*parts).count().collect()
        n_removed = sum(r["count"] for r in summary)
        affected = _partition_dicts(summary, parts)
    if parts:
        for a in _partition_dicts(new_rows.select(*parts).distinct().collect(), parts):
            if a not in affected:
                affected.append(a)
    if current is not None and (affected or not parts):
        scope = target if not parts else target.where(_partition_filter(affected, parts))
        content = scope.join(k, keys, "left_anti").unionByName(new_rows)
    else:
        content = new_rows
    if parts:
        content = partition_layout(content, parts)
    content.write.mode("overwrite").partitionBy(*parts).parquet(f"{stage}/data")
    if parts:
        present_rows = []
        if fs.has_data_files(spark, f"{stage}/data"):
            present_rows = (
                spark.read.schema(schema).option("basePath", f"{stage}/data").parquet(f"{stage}/data")
                .select(*parts).distinct().collect()
            )
        present = _partition_dicts(present_rows, parts)
        emptied = [a for a in affected if a not in present]
    else:
        present, emptied = [], []
    plan = {"schema": json.loads(schema.json()), "affected": affected, "emptied": emptied}
    _write_plan(spark, stage, plan)
    result = WriteResult(n_removed + _observed(obs), present, emptied, stage)
    if publish:
        _publish(spark, table, stage, plan)
        fs.delete_own_dir(spark, stage)
        result.stage = None
    return result
