"""The transaction lake table: loading the change feed by each write operation.

The table ``fund_raw_lake.investor_txn`` is partitioned by trade month
(``txn_month``, 'yyyy-MM' of ``txn_date``). Depending on the job, the feed is appended
as landed, merged by key (newest version wins, tombstones delete), cleared of deleted
keys, overwritten month by month, or bulk-loaded into sorted files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.columns import month_of
from lakeload.functions.schemas import parse_record_schemas, struct_of
from lakeload.operators.asof import totals_as_of
from lakeload.operators.catalog import LakeTable, catalog_sync, current_schema, files_schema, read_back
from lakeload.operators.compact import compact, data_files
from lakeload.operators.transform import conform_schema, split_required
from lakeload.operators.writes import (
    finish_pending_publishes,
    partition_layout,
    write_bulk_insert,
    write_delete,
    write_insert,
    write_overwrite_partitions,
    write_upsert,
)
from lakeload.plans.pipeline import TableSpec, ingest_table
from lakeload.plans.txn import TXN_COLUMNS, TXN_ORDER, TXN_TIE_BREAK, latest_versions, load_txn, null_key_rows
from lakeload.session import new_checkpoint_dir, new_lake_dir
from lakeload.sources import fs
from lakeload.sources.declared_csv import CsvFormat, declared_rows, numbered_lines
from lakeload.sources.files import read_table

DATABASE = "fund_raw_lake"
TABLE_NAME = "investor_txn"
LAKE_COLUMNS = TXN_COLUMNS + ["txn_month"]
# Feed rows landed before this instant form the first upsert batch, the rest the second.
SECOND_BATCH_FROM = "2025-01-01 00:00:00"
TXN_TARGET_SCHEMA = "RESOURCES/SCHEMA/INVESTOR_TXN/target.avsc"


def txn_table(path: str, name: str = TABLE_NAME, database: str = DATABASE) -> LakeTable:
    """The transaction lake table at ``path``: key txn_id, newest updated_at wins,
    partitioned by trade month."""
    return LakeTable(
        path=path,
        name=name,
        database=database,
        keys=("txn_id",),
        order_by=TXN_ORDER,
        tie_break=TXN_TIE_BREAK,
        partition_by=("txn_month",),
    )


def _new_table(spark: SparkSession, label: str, name: str = TABLE_NAME) -> LakeTable:
    return txn_table(f"{new_lake_dir(spark, label)}/{name}", name)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_month", month_of("txn_date"))


def quarantine_table(table: LakeTable) -> LakeTable:
    return LakeTable(path=table.path.rstrip("/") + "_quarantine", name=table.name + "_quarantine", database=table.database)


def upsert_feed(batch: DataFrame, table: LakeTable) -> None:
    """Merge one feed batch: rows with a null key go to the quarantine table, the
    rest are upserted with op 'D' deleting their key."""
    write_insert(null_key_rows(batch), quarantine_table(table))
    keyed = with_month(batch.where(F.col("txn_id").isNotNull()))
    write_upsert(keyed, table, delete_when=F.col("op") == "D")


def feed_batches(txn: DataFrame) -> list[DataFrame]:
    """The feed as two batches by landing time."""
    cut = F.lit(SECOND_BATCH_FROM).cast("timestamp_ntz")
    return [txn.where(F.col("landed_at") < cut), txn.where(F.col("landed_at") >= cut)]


# ----------------------------------------------------------------------------------
# Queries


def ingest_txn_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT every landing row into the month-partitioned lake table, register it,
    and read it back through the catalog."""
    spec = TableSpec(
        table_name=TABLE_NAME,
        op="INSERT",
        source_path=f"{tables_dir.rstrip('/')}/investor_txn_changes.parquet",
        target_path=f"{new_lake_dir(spark, 'txn_insert')}/{TABLE_NAME}",
        database=DATABASE,
        step_name="investor_txn_full",
        partition_by=("txn_month",),
        derive={"txn_month": "date_format(txn_date, 'yyyy-MM')"},
    )
    ingest_table(spark, spec)
    return read_back(spark, spec.table).select(*LAKE_COLUMNS)


def upsert_txn_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the lake table by key in two batches by landing time."""
    table = _new_table(spark, "txn_upsert")
    for batch in feed_batches(load_txn(spark, tables_dir)):
        upsert_feed(batch, table)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def publish_recovery_after_interrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the second feed batch without publishing it (as a writer that stopped
    between staging and replacing partitions would leave it), then finish every
    pending publish of the table. The table ends as after an uninterrupted upsert."""
    table = _new_table(spark, "txn_recovery")
    first, second = feed_batches(load_txn(spark, tables_dir))
    upsert_feed(first, table)
    keyed = with_month(second.where(F.col("txn_id").isNotNull()))
    write_upsert(keyed, table, delete_when=F.col("op") == "D", publish=False)
    finish_pending_publishes(spark, table)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def current_without_deletes(txn: DataFrame) -> DataFrame:
    """For every key, its newest row that is not a delete."""
    live = txn.where(F.col("op") != "D")
    return latest_versions(live)


def delete_txn_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every key that has a delete row anywhere in the feed from the table of
    newest non-delete rows."""
    txn = load_txn(spark, tables_dir)
    table = _new_table(spark, "txn_tombstones")
    write_insert(with_month(current_without_deletes(txn)), table)
    tombstones = txn.where((F.col("op") == "D") & F.col("txn_id").isNotNull()).select("txn_id").distinct()
    write_delete(tombstones, table)
    return read_back(spark, table).select(*LAKE_COLUMNS)


# Months a late correction batch replaces.
CORRECTION_MONTHS = ("2025-06", "2025-07", "2025-08")


def overwrite_txn_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every landing row, then replace only the months of a correction batch
    (current rows of June to August 2025) by a partition overwrite."""
    txn = load_txn(spark, tables_dir)
    table = _new_table(spark, "txn_months")
    write_insert(with_month(txn), table)
    current = with_month(latest_versions(txn).where(F.col("op") != "D"))
    write_overwrite_partitions(current.where(F.col("txn_month").isin(*CORRECTION_MONTHS)), table)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def bulk_load_txn_history(spark: SparkSession, tables_dir: str, max_rows_per_file: int = 500_000) -> DataFrame:
    """First load of all landed transactions into files sorted by scheme, key and
    version time, at most ``max_rows_per_file`` rows each, per month partition."""
    table = _new_table(spark, "txn_bulk")
    write_bulk_insert(with_month(load_txn(spark, tables_dir)), table, ("scheme_code", "txn_id", "updated_at"), max_rows_per_file)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def catalog_sync_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the upserted lake table again from its path in a new session, then
    list its partitions with their row counts read through the catalog."""
    table = _new_table(spark, "txn_catalog")
    for batch in feed_batches(load_txn(spark, tables_dir)):
        upsert_feed(batch, table)
    fresh = spark.newSession()
    if fresh.catalog.tableExists(f"{table.database}.{table.name}"):
        fresh.sql(f"DROP TABLE {table.qualified}")
    catalog_sync(fresh, table, files_schema(fresh, table))
    listed = fresh.sql(f"SHOW PARTITIONS {table.qualified}").select(
        F.regexp_extract("partition", r"^txn_month=(.*)$", 1).alias("txn_month")
    )
    counts = fresh.table(table.qualified).groupBy("txn_month").agg(F.count(F.lit(1)).alias("n_rows"))
    return listed.join(counts, "txn_month").select(
        F.lit(table.database).alias("database"), F.lit(table.name).alias("table_name"), "txn_month", "n_rows"
    )


def evolve_txn_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the table from version-1 rows (no channel column), then append the
    version-2 rows; the table gains channel as a nullable column."""
    txn = load_txn(spark, tables_dir)
    table = _new_table(spark, "txn_evolve")
    v1 = with_month(txn.where(F.col("schema_version") == 1).drop("channel"))
    v2 = with_month(txn.where(F.col("schema_version") == 2))
    write_insert(v1, table)
    write_insert(v2, table)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def row_reconciliation_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: rows landed, null keys, keys seen, keys live in the upserted table,
    and keys whose newest version is a delete."""
    txn = load_txn(spark, tables_dir)
    table = _new_table(spark, "txn_reconcile")
    for batch in feed_batches(txn):
        upsert_feed(batch, table)
    landed = with_month(txn).groupBy("txn_month").agg(
        F.count(F.lit(1)).alias("n_landed"),
        F.count_if(F.col("txn_id").isNull()).alias("n_null_keys"),
        F.count_distinct("txn_id").alias("n_keys"),
    )
    live = read_back(spark, table).groupBy("txn_month").agg(F.count(F.lit(1)).alias("n_live"))
    deleted = (
        with_month(latest_versions(txn)).where(F.col("op") == "D").groupBy("txn_month").agg(F.count(F.lit(1)).alias("n_deleted"))
    )
    return (
        landed.join(live, "txn_month", "left")
        .join(deleted, "txn_month", "left")
        .select(
            "txn_month", "n_landed",
            F.col("n_null_keys").cast("bigint").alias("n_null_keys"),
            "n_keys",
            F.coalesce("n_live", F.lit(0)).cast("bigint").alias("n_live"),
            F.coalesce("n_deleted", F.lit(0)).cast("bigint").alias("n_deleted"),
        )
    )


def backfill_months(first: str = "2024-01", last: str = "2025-12") -> list[str]:
    y, m = int(first[:4]), int(first[5:])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_txn_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the curated table one month partition at a time, oldest first; each
    month's partition is overwritten with that month's current rows.

    The feed is reduced to its current rows once, into a stage with a folder per month, so
    that a month reads its own rows only."""
    months, stage = backfill_months(), new_checkpoint_dir(spark, "txn_backfill")
    current = with_month(latest_versions(load_txn(spark, tables_dir)).where(F.col("op") != "D"))
    wanted = partition_layout(current.where(F.col("txn_month").isin(*months)), ["txn_month"])
    wanted.write.partitionBy("txn_month").parquet(stage)
    staged = spark.read.schema(current.schema).parquet(stage)
    table = _new_table(spark, "txn_backfill")
    for month in months:
        write_overwrite_partitions(staged.where(F.col("txn_month") == month), table)
    fs.delete_own_dir(spark, stage)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def quarantine_null_txn_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows whose key is null, written to the quarantine table and read back."""
    table = quarantine_table(_new_table(spark, "txn_null_keys"))
    write_insert(null_key_rows(load_txn(spark, tables_dir)), table)
    return read_back(spark, table).select(*TXN_COLUMNS, "reason")


def txn_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and keys each month partition directory receives when the feed is
    written partitioned by trade month."""
    table = _new_table(spark, "txn_layout")
    write_insert(with_month(load_txn(spark, tables_dir)), table)
    return read_back(spark, table).groupBy("txn_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("txn_id").alias("n_keys")
    )


def conform_txn_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions conformed to the declared target schema; rows with a null
    in a required column go to a quarantine table instead."""
    target = struct_of(parse_record_schemas(read_table(spark, tables_dir, "schema_files")), TXN_TARGET_SCHEMA)
    txn = load_txn(spark, tables_dir)
    good, bad = split_required(txn, target)
    rejects = LakeTable(
        path=f"{new_lake_dir(spark, 'txn_conform')}/investor_txn_rejects", name="investor_txn_rejects", database=DATABASE
    )
    write_insert(bad.withColumn("reason", F.lit("null_required")), rejects)
    return conform_schema(good, target)


# ----------------------------------------------------------------------------------
# Expected results, stated in SQL over the raw tables

INGEST_TXN_INSERT_SQL = "SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM investor_txn_changes"

OVERWRITE_TXN_MONTHS_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY txn_id
      ORDER BY updated_at DESC, landed_at DESC, source_file DESC, amount DESC NULLS LAST,
               folio_no DESC NULLS LAST, scheme_code DESC NULLS LAST, txn_type DESC NULLS LAST,
               txn_date DESC NULLS LAST, units DESC NULLS LAST, nav DESC NULLS LAST,
               status DESC NULLS LAST, channel DESC NULLS LAST, remarks DESC NULLS LAST,
               op DESC NULLS LAST, schema_version DESC NULLS LAST) AS rn
    FROM investor_txn_changes WHERE txn_id IS NOT NULL) WHERE rn = 1)
SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM investor_txn_changes
WHERE strftime(txn_date, '%Y-%m') NOT IN {CORRECTION_MONTHS}
UNION ALL
SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM latest
WHERE op <> 'D' AND strftime(txn_date, '%Y-%m') IN {CORRECTION_MONTHS}
"""

QUARANTINE_NULL_TXN_KEYS_SQL = "SELECT *, 'null_key' AS reason FROM investor_txn_changes WHERE txn_id IS NULL"

TXN_PARTITION_LAYOUT_SQL = """
SELECT strftime(txn_date, '%Y-%m') AS txn_month, count(*) AS n_rows, count(DISTINCT txn_id) AS n_keys
FROM investor_txn_changes GROUP BY 1
"""

EVOLVE_TXN_TABLE_SCHEMA_SQL = """
SELECT * REPLACE (CASE WHEN schema_version = 1 THEN NULL ELSE channel END AS channel),
       strftime(txn_date, '%Y-%m') AS txn_month
FROM investor_txn_changes WHERE schema_version IN (1, 2)
"""

CONFORM_TXN_TO_TARGET_SQL = """
SELECT txn_id, folio_no, scheme_code, txn_type, txn_date, units, amount, status, channel, updated_at
FROM investor_txn_changes
WHERE txn_id IS NOT NULL AND folio_no IS NOT NULL AND scheme_code IS NOT NULL AND txn_type IS NOT NULL
  AND txn_date IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
"""

DELETE_TXN_TOMBSTONES_SQL = """
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY txn_id
      ORDER BY updated_at DESC, landed_at DESC, source_file DESC, amount DESC NULLS LAST,
               folio_no DESC NULLS LAST, scheme_code DESC NULLS LAST, txn_type DESC NULLS LAST,
               txn_date DESC NULLS LAST, units DESC NULLS LAST, nav DESC NULLS LAST,
               status DESC NULLS LAST, channel DESC NULLS LAST, remarks DESC NULLS LAST,
               op DESC NULLS LAST, schema_version DESC NULLS LAST) AS rn
    FROM investor_txn_changes WHERE txn_id IS NOT NULL AND op <> 'D') WHERE rn = 1)
SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM live
WHERE txn_id NOT IN (SELECT txn_id FROM investor_txn_changes WHERE op = 'D' AND txn_id IS NOT NULL)
"""

BACKFILL_TXN_BY_MONTH_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY txn_id
      ORDER BY updated_at DESC, landed_at DESC, source_file DESC, amount DESC NULLS LAST,
               folio_no DESC NULLS LAST, scheme_code DESC NULLS LAST, txn_type DESC NULLS LAST,
               txn_date DESC NULLS LAST, units DESC NULLS LAST, nav DESC NULLS LAST,
               status DESC NULLS LAST, channel DESC NULLS LAST, remarks DESC NULLS LAST,
               op DESC NULLS LAST, schema_version DESC NULLS LAST) AS rn
    FROM investor_txn_changes WHERE txn_id IS NOT NULL) WHERE rn = 1)
SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM latest
WHERE op <> 'D' AND strftime(txn_date, '%Y-%m') BETWEEN '2024-01' AND '2025-12'
"""

_VERSION_ORDER = """updated_at DESC, landed_at DESC, source_file DESC, amount DESC NULLS LAST,
               folio_no DESC NULLS LAST, scheme_code DESC NULLS LAST, txn_type DESC NULLS LAST,
               txn_date DESC NULLS LAST, units DESC NULLS LAST, nav DESC NULLS LAST,
               status DESC NULLS LAST, channel DESC NULLS LAST, remarks DESC NULLS LAST,
               op DESC NULLS LAST, schema_version DESC NULLS LAST"""

_TXN_COLS_SQL = ", ".join(TXN_COLUMNS)

UPSERT_TXN_CHANGES_SQL = f"""
WITH ranked AS (
  SELECT *, landed_at >= TIMESTAMP '{SECOND_BATCH_FROM}' AS b2,
         ROW_NUMBER() OVER (PARTITION BY txn_id, landed_at >= TIMESTAMP '{SECOND_BATCH_FROM}'
                            ORDER BY {_VERSION_ORDER}) AS rn
  FROM investor_txn_changes WHERE txn_id IS NOT NULL),
w1 AS (SELECT {_TXN_COLS_SQL} FROM ranked WHERE rn = 1 AND NOT b2),
w2 AS (SELECT {_TXN_COLS_SQL} FROM ranked WHERE rn = 1 AND b2),
s AS (SELECT * FROM w1 WHERE op <> 'D'),
final AS (
  SELECT s.* FROM s LEFT JOIN w2 ON w2.txn_id = s.txn_id
  WHERE w2.txn_id IS NULL OR w2.updated_at < s.updated_at
  UNION ALL
  SELECT w2.* FROM w2 LEFT JOIN s ON s.txn_id = w2.txn_id
  WHERE w2.op <> 'D' AND (s.txn_id IS NULL OR w2.updated_at >= s.updated_at))
SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM final
"""

CATALOG_SYNC_LAKE_TABLES_SQL = f"""
SELECT 'fund_raw_lake' AS database, 'investor_txn' AS table_name, txn_month, count(*) AS n_rows
FROM ({UPSERT_TXN_CHANGES_SQL}) GROUP BY txn_month
"""

ROW_RECONCILIATION_TXN_SQL = f"""
WITH landed AS (
  SELECT strftime(txn_date, '%Y-%m') AS txn_month, count(*) AS n_landed,
         count(*) FILTER (WHERE txn_id IS NULL) AS n_null_keys, count(DISTINCT txn_id) AS n_keys
  FROM investor_txn_changes GROUP BY 1),
live AS (SELECT txn_month, count(*) AS n_live FROM ({UPSERT_TXN_CHANGES_SQL}) GROUP BY 1),
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY txn_id ORDER BY {_VERSION_ORDER}) AS rn
    FROM investor_txn_changes WHERE txn_id IS NOT NULL) WHERE rn = 1),
deleted AS (SELECT strftime(txn_date, '%Y-%m') AS txn_month, count(*) AS n_deleted FROM latest WHERE op = 'D' GROUP BY 1)
SELECT l.txn_month, l.n_landed, l.n_null_keys, l.n_keys,
       coalesce(v.n_live, 0) AS n_live, coalesce(d.n_deleted, 0) AS n_deleted
FROM landed l LEFT JOIN live v USING (txn_month) LEFT JOIN deleted d USING (txn_month)
"""


# ----------------------------------------------------------------------------------
# Landing folders of the feed

# Landing schema of the transaction feed (version 2 files; version 1 lacks channel).
TXN_LANDING_SCHEMA = (
    "txn_id bigint, folio_no string, scheme_code int, txn_type string, txn_date date, units decimal(18,4), "
    "amount decimal(18,2), nav decimal(18,4), status string, channel string, remarks string, op string, "
    "updated_at timestamp_ntz, source_file string, landed_at timestamp_ntz, schema_version int"
)


def scan_txn_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file under the feed's landing folder as one dataset, with the
    files' schemas merged (version 1 files read channel as null)."""
    from lakeload.sources.files import scan_parquet

    return scan_parquet(spark, folder, recursive=True).select(*TXN_COLUMNS)


def txn_stream_table(path: str, name: str = TABLE_NAME, database: str = DATABASE) -> LakeTable:
    """The month-partitioned table appended by incremental runs; each micro-batch's
    rows sit in their own sub-partition, so a replayed batch replaces itself."""
    from lakeload.streaming.incremental import BATCH_COLUMN

    return LakeTable(path=path, name=name, database=database, partition_by=("txn_month", BATCH_COLUMN))


def ingest_new_txn_files(
    spark: SparkSession, folder: str, table: LakeTable, checkpoint: str, max_files_per_trigger: int | None = None
) -> int:
    """One incremental INSERT run over the feed's landing folder; returns rows appended."""
    from lakeload.streaming.incremental import ingest_new_files

    return ingest_new_files(
        spark, folder, TXN_LANDING_SCHEMA, table, checkpoint, transform=with_month, max_files_per_trigger=max_files_per_trigger
    )


# ----------------------------------------------------------------------------------
# Replaying the feed as daily runs


def landing_day(df: DataFrame) -> Column:
    return F.to_date("landed_at")


def apply_daily_batches(txn: DataFrame, table: LakeTable, history: LakeTable) -> None:
    """Upsert the feed into ``table`` as one batch per landing date, in date order.

    Null keys go to the quarantine table. The per-date upserts are replayed in one
    pass (:func:`lakeload.operators.replay.replay_upserts`) instead of one
    copy-on-write rewrite per date; the state after every date is committed to
    ``history`` as validity spans by landing date, and the state after the last date
    to ``table``.
    """
    from lakeload.operators.replay import replay_upserts

    write_insert(null_key_rows(txn), quarantine_table(table))
    keyed = txn.where(F.col("txn_id").isNotNull()).withColumn("landing_date", landing_day(txn))
    final, spans = replay_upserts(
        keyed, ["txn_id"], "landing_date", "updated_at", F.col("op") == "D", TXN_TIE_BREAK
    )
    write_insert(with_month(spans), history)
    # The final state is the open spans of the committed history; reading them back
    # avoids folding the feed a second time.
    committed = read_back(txn.sparkSession, history).where(F.col("valid_to").isNull())
    write_insert(committed.select(*final.columns, "txn_month"), table, laid_out=True)


def apply_txn_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as daily runs would have left it: one upsert per landing date, in
    date order, into an empty table keyed by txn_id and partitioned by trade month."""
    root = new_lake_dir(spark, "txn_daily")
    table = txn_table(f"{root}/investor_txn_daily", "investor_txn_daily")
    history = LakeTable(
        path=f"{root}/investor_txn_daily_history", name="investor_txn_daily_history", database=DATABASE,
        partition_by=("txn_month",),
    )
    apply_daily_batches(load_txn(spark, tables_dir), table, history)
    return read_back(spark, table).select(*LAKE_COLUMNS)


def apply_txn_daily_batches_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every month partition as it stood after each landing date, from the history that
    the daily replay commits."""
    txn, root = load_txn(spark, tables_dir), new_lake_dir(spark, "txn_as_of")
    history = LakeTable(f"{root}/investor_txn_as_of", "investor_txn_as_of", DATABASE, partition_by=("txn_month",))
    apply_daily_batches(txn, txn_table(f"{root}/investor_txn_replayed", "investor_txn_replayed"), history)
    found = totals_as_of(
        read_back(spark, history), txn.select(landing_day(txn).alias("as_of_date")), "txn_month",
        {"units_total": "units", "amount_total": "amount"}, "updated_at",
    )
    return found.select(
        "as_of_date", "txn_month", "n_rows", F.col("units_total").cast("decimal(28,4)"), F.col("amount_total").cast("decimal(28,2)"),
        F.col("updated_at").alias("newest_updated_at"),
    )


def load_csv_history(spark: SparkSession, path: str, schema: StructType, table: LakeTable) -> DataFrame:
    """Load a CSV export of the transaction history, however large its file is.

    Good lines go to ``table`` with their line number, typed by the declared schema; lines with a
    wrong number of fields or a required value missing go to its quarantine table with the reason.
    Returns both, one row per line.
    """
    stage = new_checkpoint_dir(spark, "csv_history")
    lines = numbered_lines(spark, [path], ",".join(schema.fieldNames()), f"{stage}/lines")
    declared_rows(lines, schema, schema, CsvFormat()).write.parquet(f"{stage}/rows")
    rows = spark.read.parquet(f"{stage}/rows")
    reason = F.when(F.col("reason").startswith("missing_"), "missing_value").otherwise(F.col("reason"))
    write_insert(rows.where("reason IS NULL").select("line_no", *schema.fieldNames()), table)
    rejected = quarantine_table(table)
    write_insert(rows.where("reason IS NOT NULL").select("line_no", "line", reason.alias("reason")), rejected)
    fs.delete_own_dir(spark, stage)
    bad = read_back(spark, rejected).select("line_no", "reason")
    return bad.unionByName(read_back(spark, table), allowMissingColumns=True).select("line_no", "reason", *schema.fieldNames())


def compaction_report(spark: SparkSession, table: LakeTable) -> DataFrame:
    """Compact a table, and count the rows and data files of each partition before and after."""
    schema = current_schema(spark, table)
    count = lambda name: data_files(spark, table, schema).groupBy(*table.partition_by).agg(F.sum("n").alias("n_rows"), F.count("file").alias(name))
    before = count("n_files_before").drop("n_rows").collect()  # one row per partition, kept from before the change
    compact(spark, table)
    kinds = ", ".join(f"{p} string" for p in table.partition_by)
    before = spark.createDataFrame(before, f"{kinds}, n_files_before long")
    return count("n_files_after").join(before, list(table.partition_by)).select(*table.partition_by, "n_rows", "n_files_before", "n_files_after")


# ----------------------------------------------------------------------------------
# Continuous upserts of landed feed files

# Columns that order the feed's files: landing time, then file name.
TXN_FILE_ORDER = ("landed_at", "source_file")


def stream_txn_upserts(
    spark: SparkSession,
    folder: str,
    table: LakeTable,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    sink_wrapper=None,
) -> None:
    """Upsert every feed file landed under ``folder`` and not consumed before, each
    file one upsert in file order, then stop; the checkpoint records consumed files
    and committed micro-batches, so the next call resumes where this one ended.

    The stream takes files oldest first by modification time, which the landing
    process sets to the file's landing time.
    """
    from lakeload.streaming.upserts import FileOrderedUpsertSink, quarantine_for

    sink = FileOrderedUpsertSink(
        table, quarantine_for(table), checkpoint, F.col("op") == "D", TXN_FILE_ORDER, prepare=with_month
    )
    _drain_txn_files(spark, folder, sink, checkpoint, max_files_per_trigger, sink_wrapper)


def stream_txn_versions(
    spark: SparkSession, folder: str, table: LakeTable, checkpoint: str, max_files_per_trigger: int = 1, sink_wrapper=None
) -> None:
    """Like :func:`stream_txn_upserts`, but ``table`` keeps every version that was ever live, with
    the files that made it live and ended it. The history is complete up to the last merge of the
    stream's log, and after the run up to the last file."""
    from lakeload.streaming.upserts import VersionHistorySink, quarantine_for

    sink = VersionHistorySink(table, quarantine_for(table), checkpoint, F.col("op") == "D", prepare=with_month)
    _drain_txn_files(spark, folder, sink, checkpoint, max_files_per_trigger, sink_wrapper)


def _drain_txn_files(spark: SparkSession, folder: str, sink, checkpoint: str, max_files_per_trigger: int, sink_wrapper) -> None:
    from lakeload.streaming.incremental import landing_stream, run_available
    from lakeload.streaming.upserts import GrowingLots

    lots = GrowingLots(sink, checkpoint)
    stream = landing_stream(spark, folder, TXN_LANDING_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, sink_wrapper(lots) if sink_wrapper else lots, checkpoint)
    lots.merge(spark)
