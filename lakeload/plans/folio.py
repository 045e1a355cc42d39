"""Folio master: quarterly full dumps of investor accounts.

Each dump lists every open folio with its holder, contact, KYC and nominee details.
The jobs keep a master table current (by full refresh or by upsert), lay it out by
pincode prefix, and derive what changed between dumps and the validity history of
every folio's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.operators.catalog import LakeTable, read_back
from lakeload.operators.writes import write_insert, write_overwrite_table, write_upsert
from lakeload.session import new_lake_dir
from lakeload.sources.files import read_table

DATABASE = "fund_raw_lake"

FOLIO_COLUMNS = [
    "snapshot_date", "folio_no", "holder_name", "tax_id", "email", "city", "pincode",
    "kyc_status", "risk_profile", "nominee", "tags",
]
# Attributes compared between dumps (everything but the dump date and the key).
ATTRIBUTES = [c for c in FOLIO_COLUMNS if c not in ("snapshot_date", "folio_no")]


def load_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dumps with rows repeated within a dump collapsed (such rows are copies)."""
    return read_table(spark, tables_dir, "folio_snapshots").dropDuplicates(["folio_no", "snapshot_date"])


def dump_dates(dumps: DataFrame) -> list:
    """The dump dates in order: one value per dump, brought to the driver to drive
    one load per dump."""
    return [r[0] for r in dumps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def _with_next_dump(dumps: DataFrame) -> DataFrame:
    """Each row with the date of the next dump (null for the last dump)."""
    dates = dumps.select("snapshot_date").distinct()
    nxt = dates.withColumn("next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    return dumps.join(nxt, "snapshot_date")


def folio_changes(dumps: DataFrame) -> DataFrame:
    """Folios added, removed or changed at every dump against the dump before it.

    Rows of a dump are paired with the same folio's row in the previous dump by one
    full outer join on (folio, date), where the previous dump's rows are keyed by the
    date of the dump that follows them.
    """
    cur = dumps.select("folio_no", "snapshot_date", *[F.col(c).alias(f"c_{c}") for c in ATTRIBUTES], F.lit(True).alias("c_present"))
    prev = _with_next_dump(dumps).where(F.col("next_date").isNotNull()).select(
        "folio_no",
        F.col("next_date").alias("snapshot_date"),
        *[F.col(c).alias(f"p_{c}") for c in ATTRIBUTES],
        F.lit(True).alias("p_present"),
    )
    pairs = cur.join(prev, ["folio_no", "snapshot_date"], "full_outer")
    differs: list[Column] = [
        F.when(~F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in ATTRIBUTES
    ]
    changed_cols = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("p_present").isNull(), "added")
        .when(F.col("c_present").isNull(), "removed")
        .when(F.size(changed_cols) > 0, "changed")
    )
    return pairs.select(
        "snapshot_date",
        "folio_no",
        change.alias("change"),
        F.when(change == "changed", changed_cols).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.col(f"c_{c}").alias(c) for c in ATTRIBUTES],
    ).where(F.col("change").isNotNull())


def folio_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folios added, removed or changed at every dump."""
    return folio_changes(load_dumps(spark, tables_dir)).select("snapshot_date", "folio_no", "change", "changed_columns")


def folio_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity history of every folio: one row per unchanged stretch of dumps.

    A stretch starts where the folio is added or changed and ends at the next change
    or removal of the same folio; the window over a folio's events holds at most one
    row per dump.
    """
    events = folio_changes(load_dumps(spark, tables_dir))
    w = Window.partitionBy("folio_no").orderBy("snapshot_date")
    versions = events.withColumn("valid_to", F.lead("snapshot_date").over(w)).where(F.col("change") != "removed")
    return versions.select(
        "folio_no",
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *ATTRIBUTES,
    )


def _master(spark: SparkSession, name: str, **kw) -> LakeTable:
    return LakeTable(path=f"{new_lake_dir(spark, name)}/{name}", name=name, database=DATABASE, **kw)


def refresh_folio_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every dump in date order by full table overwrite; the table ends holding
    exactly the latest dump."""
    dumps = load_dumps(spark, tables_dir)
    table = _master(spark, "folio_master")
    for d in dump_dates(dumps):
        write_overwrite_table(dumps.where(F.col("snapshot_date") == F.lit(d)), table)
    return read_back(spark, table).select(*FOLIO_COLUMNS)


def upsert_folio_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every dump in date order by folio; folios missing from later dumps keep
    their last known row."""
    dumps = load_dumps(spark, tables_dir)
    table = _master(spark, "folio_master_current", keys=("folio_no",), order_by=("snapshot_date",))
    for d in dump_dates(dumps):
        write_upsert(dumps.where(F.col("snapshot_date") == F.lit(d)), table)
    return read_back(spark, table).select(*FOLIO_COLUMNS)


def latest_dump(dumps: DataFrame) -> DataFrame:
    """Rows of the most recent dump."""
    last = dumps.agg(F.max("snapshot_date").alias("snapshot_date"))
    return dumps.join(last, "snapshot_date").select(*FOLIO_COLUMNS)


def pincode_prefix(pincode: Column) -> Column:
    """First three characters of the pincode, as text; null for a null or empty code."""
    return F.when(F.length(pincode) > 0, F.substring(pincode, 1, 3))


def folio_partition_by_pincode_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest dump written partitioned by pincode prefix and read back through
    the catalog, partition values intact ('007' stays '007')."""
    rows = latest_dump(load_dumps(spark, tables_dir)).withColumn("pin_prefix", pincode_prefix(F.col("pincode")))
    table = _master(spark, "folio_by_pin_prefix", partition_by=("pin_prefix",))
    write_insert(rows, table)
    return read_back(spark, table).select(*FOLIO_COLUMNS, "pin_prefix")


# ----------------------------------------------------------------------------------
# Expected results, stated in SQL over the raw tables

_DUMPS_SQL = "SELECT DISTINCT ON (folio_no, snapshot_date) * FROM folio_snapshots"

REFRESH_FOLIO_MASTER_SQL = f"""
SELECT * FROM ({_DUMPS_SQL}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM folio_snapshots)
"""

UPSERT_FOLIO_MASTER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY folio_no ORDER BY snapshot_date DESC) AS rn FROM ({_DUMPS_SQL})
) WHERE rn = 1
"""

FOLIO_PARTITION_BY_PINCODE_PREFIX_SQL = f"""
SELECT *, CASE WHEN length(pincode) > 0 THEN substr(pincode, 1, 3) END AS pin_prefix
FROM ({REFRESH_FOLIO_MASTER_SQL})
"""
