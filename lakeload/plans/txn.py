"""Investor transactions: the change feed as landed, and what it says once reduced.

The feed ``investor_txn_changes`` holds every version of every transaction as the
registrar delivered it: repeated rows, null keys, stale and conflicting versions. The
jobs here reduce it to the current state of each transaction and report on money
flows, holdings and the quality of the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import month_of, trimmed_upper, whole_seconds_between
from lakeload.operators.latest import latest_per_key
from lakeload.operators.window import running_total
from lakeload.sources.files import read_table

TXN_TABLE = "investor_txn_changes"

# Landing columns of the transaction feed, in table order.
TXN_COLUMNS = [
    "txn_id", "folio_no", "scheme_code", "txn_type", "txn_date", "units", "amount", "nav",
    "status", "channel", "remarks", "op", "updated_at", "source_file", "landed_at", "schema_version",
]

# Transaction types that bring money (or units) into a scheme, and those that take it out.
INFLOW_TYPES = ("PURCHASE", "SIP", "SWITCH_IN")
OUTFLOW_TYPES = ("REDEMPTION", "SWITCH_OUT")
# Types that add units to a folio; dividend reinvestment adds units but is not a flow of money.
UNIT_IN_TYPES = ("PURCHASE", "SIP", "SWITCH_IN", "DIVIDEND_REINVEST")

# Which version of a transaction wins: newest updated_at, then latest landing, then
# file name, then amount; the remaining columns settle any tie left.
TXN_ORDER = ("updated_at",)
TXN_TIE_BREAK = ("landed_at", "source_file", "amount")


def load_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TXN_TABLE)


def latest_versions(txn: DataFrame) -> DataFrame:
    """Newest version of every non-null transaction key, delete rows included."""
    keyed = txn.where(F.col("txn_id").isNotNull())
    return latest_per_key(keyed, ["txn_id"], TXN_ORDER, TXN_TIE_BREAK).select(*txn.columns)


def current_transactions(txn: DataFrame) -> DataFrame:
    """Latest versions that are not deletes, with the transaction type normalised."""
    return latest_versions(txn).where(F.col("op") != "D").withColumn("txn_type", trimmed_upper("txn_type"))


def confirmed_transactions(txn: DataFrame) -> DataFrame:
    return current_transactions(txn).where(F.col("status") == "CONFIRMED")


def signed_units() -> F.Column:
    t = F.col("txn_type")
    return F.when(t.isin(*OUTFLOW_TYPES), -F.col("units")).when(t.isin(*UNIT_IN_TYPES), F.col("units"))


# ----------------------------------------------------------------------------------
# Queries over the reduced feed


def latest_txn_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every transaction key, with a deterministic rule for ties."""
    return latest_versions(load_txn(spark, tables_dir)).select(*TXN_COLUMNS)


def txn_scheme_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current transaction with its scheme's attributes (null when the scheme
    is unknown to the scheme master)."""
    current = current_transactions(load_txn(spark, tables_dir))
    schemes = read_table(spark, tables_dir, "fund_schemes").select(
        "scheme_code", "fund_house", "category", "plan", "payout_option"
    )
    return current.join(schemes, "scheme_code", "left").select(
        "txn_id", "scheme_code", "txn_type", "txn_date", "amount", "status",
        "fund_house", "category", "plan", "payout_option",
    )


def monthly_flows(confirmed: DataFrame) -> DataFrame:
    t = F.col("txn_type")
    inflow = F.coalesce(F.sum(F.when(t.isin(*INFLOW_TYPES), F.col("amount"))), F.lit(0).cast("decimal(28,2)"))
    outflow = F.coalesce(F.sum(F.when(t.isin(*OUTFLOW_TYPES), F.col("amount"))), F.lit(0).cast("decimal(28,2)"))
    return (
        confirmed.groupBy("scheme_code", month_of("txn_date").alias("txn_month"))
        .agg(inflow.alias("inflow"), outflow.alias("outflow"), F.count(F.lit(1)).alias("n_txns"))
        .select(
            "scheme_code",
            "txn_month",
            F.col("inflow").cast("decimal(28,2)").alias("inflow"),
            F.col("outflow").cast("decimal(28,2)").alias("outflow"),
            (F.col("inflow") - F.col("outflow")).cast("decimal(29,2)").alias("net_flow"),
            "n_txns",
        )
    )


def scheme_monthly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly inflow, outflow and net flow of money per scheme."""
    return monthly_flows(confirmed_transactions(load_txn(spark, tables_dir)))


def top_schemes_by_inflow(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each month, the ``k`` schemes with the largest net inflow.

    A ``row_number() <= k`` filter lets Spark keep only the first ``k`` rows of each
    month in every task before the shuffle (window group limit).
    """
    flows = monthly_flows(confirmed_transactions(load_txn(spark, tables_dir)))
    w = Window.partitionBy("txn_month").orderBy(F.col("net_flow").desc(), F.col("scheme_code").asc())
    return (
        flows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("txn_month", F.col("rank").cast("int"), "scheme_code", "net_flow")
    )


def folio_running_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running unit balance of every folio in every scheme, transaction by transaction."""
    rows = (
        confirmed_transactions(load_txn(spark, tables_dir))
        .where(F.col("units").isNotNull())
        .select("folio_no", "scheme_code", "txn_id", "txn_date", "updated_at", "txn_type", signed_units().alias("signed_units"))
    )
    balances = running_total(
        rows,
        group_by=["folio_no", "scheme_code"],
        bucket="txn_date",
        order_by=["txn_date", "updated_at", "txn_id"],
        value="signed_units",
        out="running_units",
    )
    return balances.select(
        "folio_no", "scheme_code", "txn_id", "txn_date", "txn_type",
        F.col("signed_units").cast("decimal(18,4)").alias("signed_units"),
        F.col("running_units").cast("decimal(28,4)").alias("running_units"),
    )


def folio_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each folio holds in each scheme after all confirmed current transactions."""
    rows = confirmed_transactions(load_txn(spark, tables_dir)).where(F.col("units").isNotNull())
    return rows.groupBy("folio_no", "scheme_code").agg(
        F.sum(signed_units()).cast("decimal(28,4)").alias("units_held"),
        F.count(F.lit(1)).alias("n_txns"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )


def fund_house_flow_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed inflows by fund house and category, with subtotals per fund house
    and a grand total."""
    inflows = confirmed_transactions(load_txn(spark, tables_dir)).where(F.col("txn_type").isin(*INFLOW_TYPES))
    schemes = read_table(spark, tables_dir, "fund_schemes").select("scheme_code", "fund_house", "category")
    rolled = (
        inflows.join(schemes, "scheme_code", "inner")
        .rollup("fund_house", "category")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("inflow"),
            F.count(F.lit(1)).alias("n_txns"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "house").otherwise("total")
    return rolled.select(level.alias("level"), "fund_house", "category", "inflow", "n_txns")


def txn_keys_by_landing_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered in 2024 files against keys delivered later: in both, only 2024,
    only later."""
    txn = load_txn(spark, tables_dir).where(F.col("txn_id").isNotNull())
    year = F.year("landed_at")
    per_key = txn.groupBy("txn_id").agg(
        F.max(year == 2024).alias("in_a"), F.max(year >= 2025).alias("in_b")
    )
    category = (
        F.when(F.col("in_a") & F.col("in_b"), "both")
        .when(F.col("in_a"), "only_2024")
        .when(F.col("in_b"), "only_later")
    )
    counts = per_key.select(category.alias("category")).where(F.col("category").isNotNull()).groupBy("category").count()
    categories = spark.createDataFrame([("both",), ("only_2024",), ("only_later",)], "category string")
    return categories.join(counts, "category", "left").select(
        "category", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_keys")
    )


# ----------------------------------------------------------------------------------
# Delivery quality


def dedupe_exact_txn_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landing row with the number of copies it had."""
    txn = load_txn(spark, tables_dir)
    return txn.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def null_key_rows(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("txn_id").isNull()).select(*TXN_COLUMNS, F.lit("null_key").alias("reason"))


def stale_versions(txn: DataFrame) -> DataFrame:
    """Versions that landed after a newer version of the same key had already landed.

    Per key and landing time the greatest version time is taken first, so the window
    that carries the running maximum over earlier landings sees one row per landing,
    not one per delivered row.
    """
    keyed = txn.where(F.col("txn_id").isNotNull())
    per_landing = keyed.groupBy("txn_id", "landed_at").agg(F.max("updated_at").alias("max_upd"))
    earlier = Window.partitionBy("txn_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    newer = per_landing.withColumn("newer_updated_at", F.max("max_upd").over(earlier)).drop("max_upd")
    rows = keyed.select("txn_id", "updated_at", "source_file", "landed_at").distinct()
    return (
        rows.join(newer, ["txn_id", "landed_at"])
        .where(F.col("newer_updated_at") > F.col("updated_at"))
        .select(
            "txn_id", "updated_at", "source_file", "landed_at", "newer_updated_at",
            whole_seconds_between("updated_at", "landed_at").alias("lag_seconds"),
        )
    )


def stale_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that must lose because a newer version had already landed."""
    return stale_versions(load_txn(spark, tables_dir))


def duplicate_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions (key and version time) delivered more than once: exact re-deliveries
    against conflicting rows."""
    keyed = load_txn(spark, tables_dir).where(F.col("txn_id").isNotNull())
    distinct_rows = keyed.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("txn_id", "updated_at")
        .agg(
            F.sum("copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_distinct("amount").alias("n_amounts"),
        )
        .where(F.col("n_rows") > 1)
        .select("txn_id", "updated_at", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"), "n_amounts")
    )


def landing_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, keys, and how late its rows arrived."""
    txn = load_txn(spark, tables_dir)
    late = (F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("updated_at").cast("timestamp"))) > 86_400 * 1_000_000
    per_file = txn.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("txn_id").alias("n_keys"),
        F.max("landed_at").alias("landed_at"),
        F.min("updated_at").alias("min_updated_at"),
        F.max("updated_at").alias("max_updated_at"),
        F.count_if(late).alias("n_late"),
    )
    return per_file.select(
        "source_file", "n_rows", "n_keys", "landed_at", "min_updated_at", "max_updated_at",
        whole_seconds_between("min_updated_at", "landed_at").alias("max_lag_seconds"),
        F.col("n_late").cast("bigint").alias("n_late"),
    )


# ----------------------------------------------------------------------------------
# Approximate aggregates


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of confirmed amounts per scheme.

    ``percentile_approx`` keeps a mergeable quantile sketch per scheme, built on the map
    side, so a scheme holding a large share of the rows costs no single-task sort. Its
    rank error is at most ``1/accuracy`` of the scheme's count.
    """
    amounts = confirmed_transactions(load_txn(spark, tables_dir)).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        amounts.groupBy("scheme_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "scheme_code", "n",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def approx_distinct_folios(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct investing folios per scheme and month, from all confirmed
    landing rows (HyperLogLog++, relative standard deviation ``rsd``)."""
    txn = load_txn(spark, tables_dir).where(F.col("status") == "CONFIRMED")
    return txn.groupBy("scheme_code", month_of("txn_date").alias("txn_month")).agg(
        F.approx_count_distinct("folio_no", rsd).cast("bigint").alias("n_folios"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# ----------------------------------------------------------------------------------
# The per-table transform of the transaction feed

# SQL transform applied to landed transaction batches before they are written:
# normalises the transaction type and remarks, derives the month partition and the
# delete flag. <SRC> is the incoming batch.
NORMALIZE_TXN_TRANSFORM = r"""
SELECT txn_id,
       folio_no,
       scheme_code,
       upper(trim(txn_type)) AS txn_type,
       txn_date,
       amount,
       status,
       updated_at,
       nullif(regexp_replace(remarks, '^\\s+|\\s+$', ''), '') AS remarks,
       date_format(txn_date, 'yyyy-MM') AS txn_month,
       op = 'D' AS is_delete
FROM <SRC>
"""


def normalize_txn_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction feed after its per-table SQL transform."""
    from lakeload.operators.transform import sql_transform

    return sql_transform(load_txn(spark, tables_dir), NORMALIZE_TXN_TRANSFORM)


# ----------------------------------------------------------------------------------
# Expected results, stated in SQL over the raw tables

LATEST_TXN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY txn_id
    ORDER BY updated_at DESC, landed_at DESC, source_file DESC, amount DESC NULLS LAST,
             folio_no DESC NULLS LAST, scheme_code DESC NULLS LAST, txn_type DESC NULLS LAST,
             txn_date DESC NULLS LAST, units DESC NULLS LAST, nav DESC NULLS LAST,
             status DESC NULLS LAST, channel DESC NULLS LAST, remarks DESC NULLS LAST,
             op DESC NULLS LAST, schema_version DESC NULLS LAST) AS rn
  FROM investor_txn_changes WHERE txn_id IS NOT NULL
) WHERE rn = 1
"""

CURRENT_TXN_SQL = f"""
SELECT * REPLACE (upper(trim(txn_type)) AS txn_type) FROM ({LATEST_TXN_SQL}) WHERE op <> 'D'
"""

CONFIRMED_TXN_SQL = f"SELECT * FROM ({CURRENT_TXN_SQL}) WHERE status = 'CONFIRMED'"

SCHEME_MONTHLY_FLOWS_SQL = f"""
SELECT scheme_code, strftime(txn_date, '%Y-%m') AS txn_month,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type IN ('PURCHASE','SIP','SWITCH_IN')), 0) AS DECIMAL(28,2)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type IN ('REDEMPTION','SWITCH_OUT')), 0) AS DECIMAL(28,2)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type IN ('PURCHASE','SIP','SWITCH_IN')), 0)
          - coalesce(sum(amount) FILTER (WHERE txn_type IN ('REDEMPTION','SWITCH_OUT')), 0) AS DECIMAL(29,2)) AS net_flow,
       count(*) AS n_txns
FROM ({CONFIRMED_TXN_SQL}) GROUP BY 1, 2
"""

TOP_SCHEMES_BY_INFLOW_SQL = f"""
SELECT txn_month, CAST(rank AS INTEGER) AS rank, scheme_code, net_flow FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY txn_month ORDER BY net_flow DESC, scheme_code ASC) AS rank
  FROM ({SCHEME_MONTHLY_FLOWS_SQL})
) WHERE rank <= 5
"""

SIGNED_UNITS_SQL = """CASE WHEN txn_type IN ('REDEMPTION','SWITCH_OUT') THEN -units
     WHEN txn_type IN ('PURCHASE','SIP','SWITCH_IN','DIVIDEND_REINVEST') THEN units END"""

FOLIO_HOLDINGS_SQL = f"""
SELECT folio_no, scheme_code, CAST(sum({SIGNED_UNITS_SQL}) AS DECIMAL(28,4)) AS units_held,
       count(*) AS n_txns, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM ({CONFIRMED_TXN_SQL}) WHERE units IS NOT NULL GROUP BY 1, 2
"""

FOLIO_RUNNING_UNITS_SQL = f"""
SELECT folio_no, scheme_code, txn_id, txn_date, txn_type,
       CAST({SIGNED_UNITS_SQL} AS DECIMAL(18,4)) AS signed_units,
       CAST(sum({SIGNED_UNITS_SQL}) OVER (PARTITION BY folio_no, scheme_code ORDER BY txn_date, updated_at, txn_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,4)) AS running_units
FROM ({CONFIRMED_TXN_SQL}) WHERE units IS NOT NULL
"""

TXN_SCHEME_ENRICHMENT_SQL = f"""
SELECT t.txn_id, t.scheme_code, t.txn_type, t.txn_date, t.amount, t.status,
       s.fund_house, s.category, s.plan, s.payout_option
FROM ({CURRENT_TXN_SQL}) t LEFT JOIN fund_schemes s USING (scheme_code)
"""

FUND_HOUSE_FLOW_ROLLUP_SQL = f"""
SELECT CASE GROUPING(fund_house, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'house' ELSE 'total' END AS level,
       fund_house, category,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS inflow, count(*) AS n_txns
FROM ({CONFIRMED_TXN_SQL}) t JOIN fund_schemes s USING (scheme_code)
WHERE txn_type IN ('PURCHASE','SIP','SWITCH_IN')
GROUP BY ROLLUP (fund_house, category)
"""

TXN_KEYS_BY_LANDING_YEAR_SQL = """
WITH a AS (SELECT DISTINCT txn_id FROM investor_txn_changes WHERE txn_id IS NOT NULL AND year(landed_at) = 2024),
     b AS (SELECT DISTINCT txn_id FROM investor_txn_changes WHERE txn_id IS NOT NULL AND year(landed_at) >= 2025)
SELECT 'both' AS category, (SELECT count(*) FROM a JOIN b USING (txn_id)) AS n_keys
UNION ALL SELECT 'only_2024', (SELECT count(*) FROM a ANTI JOIN b USING (txn_id))
UNION ALL SELECT 'only_later', (SELECT count(*) FROM b ANTI JOIN a USING (txn_id))
"""

DEDUPE_EXACT_TXN_ROWS_SQL = f"""
SELECT {", ".join(TXN_COLUMNS)}, count(*) AS n_copies FROM investor_txn_changes GROUP BY ALL
"""

QUARANTINE_NULL_TXN_KEYS_SQL = "SELECT *, 'null_key' AS reason FROM investor_txn_changes WHERE txn_id IS NULL"

STALE_UPDATE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT txn_id, updated_at, source_file, landed_at FROM investor_txn_changes WHERE txn_id IS NOT NULL)
SELECT r.txn_id, r.updated_at, r.source_file, r.landed_at,
       (SELECT max(s.updated_at) FROM investor_txn_changes s
         WHERE s.txn_id = r.txn_id AND s.landed_at < r.landed_at) AS newer_updated_at,
       CAST(floor(date_diff('microsecond', r.updated_at, r.landed_at) / 1000000) AS BIGINT) AS lag_seconds
FROM r
WHERE EXISTS (SELECT 1 FROM investor_txn_changes s
              WHERE s.txn_id = r.txn_id AND s.updated_at > r.updated_at AND s.landed_at < r.landed_at)
"""

DUPLICATE_VERSION_AUDIT_SQL = f"""
WITH d AS (SELECT {", ".join(TXN_COLUMNS)}, count(*) AS copies FROM investor_txn_changes
           WHERE txn_id IS NOT NULL GROUP BY ALL)
SELECT txn_id, updated_at, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(*) > 1 AS conflicting, count(DISTINCT amount) AS n_amounts
FROM d GROUP BY txn_id, updated_at HAVING sum(copies) > 1
"""

LANDING_LAG_BY_FILE_SQL = """
SELECT source_file, count(*) AS n_rows, count(DISTINCT txn_id) AS n_keys, max(landed_at) AS landed_at,
       min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
       CAST(floor(date_diff('microsecond', min(updated_at), max(landed_at)) / 1000000) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE date_diff('microsecond', updated_at, landed_at) > 86400000000) AS n_late
FROM investor_txn_changes GROUP BY source_file
"""

NORMALIZE_TXN_TRANSFORM_SQL = r"""
SELECT txn_id, folio_no, scheme_code, upper(trim(txn_type)) AS txn_type, txn_date, amount, status, updated_at,
       nullif(regexp_replace(remarks, '^\s+|\s+$', '', 'g'), '') AS remarks,
       strftime(txn_date, '%Y-%m') AS txn_month, op = 'D' AS is_delete
FROM investor_txn_changes
"""

APPROX_DISTINCT_FOLIOS_COUNTS_SQL = """
SELECT scheme_code, strftime(txn_date, '%Y-%m') AS txn_month, count(DISTINCT folio_no) AS n_folios, count(*) AS n_rows
FROM investor_txn_changes WHERE status = 'CONFIRMED' GROUP BY 1, 2
"""

TXN_LANDING_ROWS_SQL = "SELECT * FROM investor_txn_changes"
