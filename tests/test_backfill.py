"""Rebuilding the transaction table month by month, from rows made up here."""
import datetime as dt
from decimal import Decimal

from lakeload.plans import txn_lake
from lakeload.plans.txn import TXN_COLUMNS


def test_every_month_reads_rows_that_are_reduced_once(spark, scratch_dir, monkeypatch):
    def row(key, day, version, op="I"):
        at = dt.datetime(2025, 1, version)
        return (key, "F1", 7, "SIP", day, Decimal(1), Decimal(version), Decimal(1), "CONFIRMED", None, None, op, at, "f", at, 2)

    january, may, outside = dt.date(2024, 1, 31), dt.date(2025, 5, 1), dt.date(2026, 1, 1)
    rows = [
        row(1, january, 1), row(1, may, 2), row(1, may, 2), row(2, january, 3), row(3, may, 1), row(3, may, 2, "D"),
        row(None, may, 1), row(4, outside, 1),
    ]
    spark.createDataFrame(rows, txn_lake.TXN_LANDING_SCHEMA).write.parquet(f"{scratch_dir}/investor_txn_changes.parquet")
    write, plans = txn_lake.write_overwrite_partitions, []

    def watched(df, table):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, table)

    monkeypatch.setattr(txn_lake, "write_overwrite_partitions", watched)
    got = txn_lake.backfill_txn_by_month(spark, scratch_dir)
    assert got.columns == [*TXN_COLUMNS, "txn_month"]
    assert sorted((r.txn_id, r.txn_month, r.amount) for r in got.collect()) == [(1, "2025-05", 2), (2, "2024-01", 3)]
    assert len(plans) == 24 and not any("Aggregate" in plan for plan in plans)
