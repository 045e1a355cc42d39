"""Streaming upserts of landed files: one upsert per file in landing order, whatever
number of files a micro-batch takes, and a second run adds nothing."""
import collections
import datetime as dt
import glob
import os
import random
from decimal import Decimal

import pytest

from lakeload.operators.catalog import read_back
from lakeload.plans.txn_lake import LAKE_COLUMNS, TXN_LANDING_SCHEMA, stream_txn_upserts, txn_table
from lakeload.session import new_checkpoint_dir


def _row(txn_id, updated_day, op, remark, landed_day, name):
    landed = dt.datetime(2025, 3, landed_day)
    return (
        txn_id, "F1", 7, "PURCHASE", dt.date(2025, 2, 1 + txn_id), Decimal("1.0000"), Decimal("5.00"),
        Decimal("5.0000"), "CONFIRMED", "WEB", remark, op, dt.datetime(2025, 2, updated_day), name, landed, 2,
    )


# Files in landing order. Key 1 is updated, deleted, then re-created by an older row;
# key 2 receives a stale update; key 3 a delete of a key never stored; one null key.
FILES = [
    ("a.parquet", 1, [_row(1, 10, "I", "first", 1, "a.parquet"), _row(2, 20, "I", "two", 1, "a.parquet")]),
    ("b.parquet", 2, [_row(1, 12, "U", "second", 2, "b.parquet"), _row(2, 15, "U", "stale", 2, "b.parquet")]),
    ("c.parquet", 3, [_row(1, 14, "D", None, 3, "c.parquet"), _row(3, 1, "D", None, 3, "c.parquet")]),
    ("d.parquet", 4, [_row(1, 5, "U", "again", 4, "d.parquet"), (None,) + _row(9, 1, "I", "nokey", 4, "d.parquet")[1:]]),
]


def _land(spark, folder):
    for name, day, rows in FILES:
        spark.createDataFrame(rows, TXN_LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
        stamp = dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc).timestamp()
        for path in glob.glob(f"{folder.removeprefix('file:')}/{name}/*"):
            os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("per_batch", [1, 3])
def test_file_ordered_upserts(spark, scratch_dir, per_batch):
    folder = f"{scratch_dir}/landing"
    _land(spark, folder)
    table = txn_table(f"{scratch_dir}/lake/t", f"txn_stream_test_{per_batch}")
    checkpoint = new_checkpoint_dir(spark, "stream_test")
    stream_txn_upserts(spark, folder, table, checkpoint, per_batch)
    got = {r.txn_id: r for r in read_back(spark, table).select(*LAKE_COLUMNS).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].remarks == "again" and got[1].txn_month == "2025-02"
    assert got[2].remarks == "two"
    quarantined = spark.read.parquet(table.path + "_quarantine").collect()
    assert [r.remarks for r in quarantined] == ["nokey"]

    stream_txn_upserts(spark, folder, table, checkpoint, per_batch)
    assert read_back(spark, table).count() == 2
