"""Money that is missing or was paid wrongly: instalments that never came, payouts to claim back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.txn import CONFIRMED_TXN_SQL, LATEST_TXN_SQL, confirmed_transactions, latest_versions, load_txn
from lakeload.sources.files import read_table

#: The transaction feed starts and ends with these months.
FIRST_MONTH, LAST_DAY = "2024-01-01", "2025-12-31"


def _month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def missed_instalments(plans: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Months owed, met and missed by every monthly plan that owes any.

    A plan owes each month from its start to the earliest of its end, its cancellation and the
    end of the feed. A month is met by a confirmed SIP transaction of its account and scheme.
    """
    first = F.greatest(_month_number("start_date"), _month_number(F.lit(FIRST_MONTH).cast("date")))
    last = _month_number(F.least("end_date", "cancelled_on", F.lit(LAST_DAY).cast("date")))
    owed = plans.select("sip_id", "folio_no", "scheme_code", first.alias("first"), last.alias("last")).where("first <= last")
    paid = confirmed.where("txn_type = 'SIP'").select("folio_no", "scheme_code", _month_number("txn_date").alias("month")).distinct()
    paid = paid.groupBy("folio_no", "scheme_code").agg(F.array_sort(F.collect_list("month")).alias("months"))  # one per month at most
    met = F.filter(F.coalesce("months", F.array().cast("array<int>")), lambda m: (m >= F.col("first")) & (m <= F.col("last")))
    whole = owed.join(paid, ["folio_no", "scheme_code"], "left").withColumn("met", met)
    # Between two met months, and before the first and after the last, lie the missed ones.
    fence = F.concat(F.array(F.col("first") - 1), "met", F.array(F.col("last") + 1))
    gaps = F.zip_with(F.slice("fence", 2, F.size("fence")), F.slice("fence", 1, F.size("fence") - 1), lambda b, a: b - a - 1)
    latest = F.try_element_at("met", F.lit(-1))
    return whole.withColumn("fence", fence).select(
        "sip_id", "folio_no", "scheme_code",
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_due"),
        F.size("met").cast("long").alias("n_met"),
        F.array_max(gaps).cast("long").alias("longest_gap"),
        F.date_format(F.make_date(F.floor(latest / 12).cast("int"), latest % 12 + 1, F.lit(1)), "yyyy-MM").alias("last_met_month"),
    )


def sip_missed_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalments owed, met and missed by every standing monthly plan."""
    return missed_instalments(read_table(spark, tables_dir, "sip_registrations"), confirmed_transactions(load_txn(spark, tables_dir)))


def recoverable_payouts(payouts: DataFrame, txn: DataFrame) -> DataFrame:
    """Payouts to claim back, with the first reason that applies: unknown_txn, not_confirmed, or
    paid_before (only the earliest payout for a transaction is due)."""
    current = latest_versions(txn).select("txn_id", ((F.col("op") != "D") & (F.col("status") == "CONFIRMED")).alias("confirmed"))
    earliest = payouts.where("txn_id IS NOT NULL").groupBy("txn_id").agg(F.min(F.struct("paid_on", "payout_id"))["payout_id"].alias("due"))
    reason = (
        F.when(F.col("confirmed").isNull(), "unknown_txn")
        .when(~F.col("confirmed"), "not_confirmed")
        .when(F.col("due") != F.col("payout_id"), "paid_before")
    )
    return payouts.join(current, "txn_id", "left").join(earliest, "txn_id", "left").withColumn("reason", reason).where("reason IS NOT NULL").select(
        "payout_id", "txn_id", F.upper(F.trim("distributor_code")).alias("distributor_code"), "paid_on", "brokerage", "reason"
    )


def brokerage_to_recover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributor payouts for unknown, unconfirmed or already paid transactions."""
    return recoverable_payouts(read_table(spark, tables_dir, "brokerage_payouts"), load_txn(spark, tables_dir))


BROKERAGE_TO_RECOVER_SQL = f"""
WITH latest AS ({LATEST_TXN_SQL}), judged AS (
  SELECT p.*, CASE WHEN l.txn_id IS NULL THEN 'unknown_txn' WHEN l.op = 'D' OR l.status <> 'CONFIRMED' THEN 'not_confirmed'
    WHEN row_number() OVER (PARTITION BY p.txn_id ORDER BY p.paid_on, p.payout_id) > 1 THEN 'paid_before' END AS reason
  FROM brokerage_payouts p LEFT JOIN latest l USING (txn_id))
SELECT payout_id, txn_id, upper(trim(distributor_code)) AS distributor_code, paid_on, brokerage, reason
FROM judged WHERE reason IS NOT NULL
"""

SIP_MISSED_INSTALMENTS_SQL = f"""
WITH paid AS (
  SELECT DISTINCT folio_no, scheme_code, date_trunc('month', txn_date)::DATE AS m
  FROM ({CONFIRMED_TXN_SQL}) WHERE upper(trim(txn_type)) = 'SIP'
), due AS (
  SELECT sip_id, folio_no, scheme_code, unnest(generate_series(greatest(date_trunc('month', start_date), TIMESTAMP '2024-01-01'),
    date_trunc('month', least(end_date, cancelled_on, DATE '2025-12-31')), INTERVAL 1 MONTH))::DATE AS m FROM sip_registrations
), marked AS (
  SELECT d.*, p.m IS NOT NULL AS met, count(p.m) OVER (PARTITION BY sip_id ORDER BY d.m) AS run
  FROM due d LEFT JOIN paid p USING (folio_no, scheme_code, m)
), runs AS (SELECT sip_id, run, count(*) FILTER (NOT met) AS gap FROM marked GROUP BY ALL)
SELECT sip_id, folio_no, scheme_code, count(*) AS n_due, count(*) FILTER (met) AS n_met,
  (SELECT max(gap) FROM runs r WHERE r.sip_id = marked.sip_id) AS longest_gap, strftime(max(m) FILTER (met), '%Y-%m') AS last_met_month
FROM marked GROUP BY sip_id, folio_no, scheme_code
"""
