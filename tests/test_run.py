"""The whole ingestion run over a small landing folder built here: good specs load,
bad ones are rejected or fail without stopping the rest, and the log is complete."""
import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from lakeload.plans.runs import submit_run

TXN_DDL = (
    "txn_id bigint, folio_no string, scheme_code int, txn_type string, txn_date date, units decimal(18,4), "
    "amount decimal(18,2), nav decimal(18,4), status string, channel string, remarks string, op string, "
    "updated_at timestamp_ntz, source_file string, landed_at timestamp_ntz, schema_version int"
)


def _txn(i, op="U", when=1, txn_id=None):
    ts = dt.datetime(2025, 1, when)
    return (
        txn_id if txn_id is not None else i, f"F{i}", 100, " purchase ", dt.date(2025, 1 + i % 3, 5),
        Decimal("1.0000"), Decimal("10.00"), Decimal("10.0000"), "CONFIRMED", "WEB", "  r  ", op,
        ts, "f.parquet", ts, 2,
    )


def _spec(op, table="INVESTOR_TXN", source="LANDING_DATA/INVESTOR_TXN", layout="BY_MONTH", **extra):
    spec = {
        "job_source": "DFS", "job_type": "FULL", "op": op, "table_name": table, "dfs_source_key": source,
        "property_key": f"RESOURCES/FULL/{table}/{layout}/{table.lower()}.properties",
        "target_key": f"RAW_LAKE_DATA/{table}", "db_name": "run_test_db",
    }
    spec.update(extra)
    return spec


def test_run_loads_isolates_and_logs(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    rows = [_txn(i) for i in range(6)] + [_txn(9, txn_id=None)]
    rows[-1] = (None,) + rows[-1][1:]
    spark.createDataFrame(rows, TXN_DDL).write.parquet(f"{landing}/LANDING_DATA/INVESTOR_TXN/b1")
    manifests = spark.createDataFrame(
        [
            ("m1.json", json.dumps({"steps": [
                _spec("INSERT"),
                _spec("UPSERT"),
                _spec("FLY"),
                _spec("INSERT", table="OTHER", source="LANDING_DATA/OTHER"),
                _spec("INSERT", layout="NO_PARTITION"),
            ]})),
            # made up for the test: a body that is not JSON
            ("broken.json", "{not json"),
        ],
        "manifest_key string, body string",
    ).withColumn("uploaded_at", F.current_timestamp().cast("timestamp_ntz"))
    requests = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 2, 1), [("m1.json", None)]),
            (2, dt.datetime(2025, 2, 2), [("broken.json", None), ("absent.json", None)]),
            (3, dt.datetime(2025, 2, 3), None),
        ],
        "request_id bigint, received_at timestamp_ntz, jobs_to_submit array<struct<job_file_name:string,cluster:string>>",
    )
    schema_files = spark.createDataFrame([], "schema_key string, body string")
    by_month = (
        "write.recordkey.field=txn_id\nwrite.precombine.field=updated_at\nwrite.partitionpath.field=txn_month\n"
        "transformer.sql=SELECT * EXCEPT (txn_type), upper(trim(txn_type)) AS txn_type, date_format(txn_date, 'yyyy-MM') AS txn_month FROM <SRC>"
    )
    folder = "RESOURCES/FULL/INVESTOR_TXN"
    property_files = spark.createDataFrame(
        [(f"{folder}/BY_MONTH/investor_txn.properties", by_month), (f"{folder}/NO_PARTITION/investor_txn.properties", "write.recordkey.field=txn_id"),
         ("RESOURCES/FULL/OTHER/BY_MONTH/other.properties", "")],
        "property_key string, body string",
    )
    log = submit_run(spark, requests, manifests, property_files, schema_files, landing, f"{scratch_dir}/lake")
    got = {(r.request_id, r.job_pos, r.step_pos): r for r in log.collect()}
    assert len(got) == 8

    insert = got[(1, 1, 1)]
    assert (insert.table_name, insert.step_name, insert.op, insert.status) == (
        "investor_txn", "investor_txn_full", "INSERT", "succeeded"
    )
    assert insert.rows_written == 7
    upsert = got[(1, 1, 2)]
    assert upsert.status == "succeeded" and upsert.rows_written == 6
    assert (got[(1, 1, 3)].status, got[(1, 1, 3)].error, got[(1, 1, 3)].table_name) == ("rejected", "bad_op", None)
    missing = got[(1, 1, 4)]
    assert missing.status == "failed" and "empty or absent" in missing.error and missing.rows_written is None
    relayout = got[(1, 1, 5)]
    assert (relayout.status, relayout.rows_written) == ("succeeded", 7)
    assert (got[(2, 1, None)].status, got[(2, 1, None)].error) == ("rejected", "manifest_unreadable")
    assert got[(2, 2, None)].error == "manifest_not_found"
    assert got[(3, None, None)].error == "no_jobs_to_submit"

    table = spark.table("run_test_db.investor_txn")
    # The insert appended all seven rows and the upsert replaced the six keyed ones. The last
    # insert has no months, so its rows lie in the null partition of the stored layout.
    assert table.count() == 14 and table.where("txn_month IS NULL").count() == 7
    assert {r.txn_type for r in table.where("txn_month IS NOT NULL").collect()} == {"PURCHASE"}
    assert spark.table("run_test_db.investor_txn_quarantine").count() == 1


def test_transforms_named_by_properties_files(spark, small_dir):
    from lakeload.plans.transforms import sql_transform_per_table

    rows = sql_transform_per_table(spark, small_dir).collect()
    feed = spark.read.parquet(f"{small_dir}/investor_txn_changes.parquet")
    expected = {"txn_month": feed.where("op <> 'D'").count(), None: feed.where("status = 'CONFIRMED'").count()}
    txn = [r for r in rows if r.table_name == "investor_txn"]
    assert txn and len({r.property_key for r in rows}) == len(rows)
    for r in txn:
        assert r.rows_in == feed.count() and r.rows_out == expected[next(iter(r.partition_by), None)]
    for r in rows:
        assert (r.rows_out is None) == (r.problem is not None)


PROPERTIES = {
    "plain": "write.recordkey.field=id\nwrite.precombine.field=version\n",
    "months": "write.recordkey.field=id\nwrite.precombine.field=version\nwrite.partitionpath.field=m,kind\n"
    "transformer.sql=SELECT *, substring(day, 1, 7) AS m FROM <SRC> WHERE id IS NULL OR id < 90",
    "keyless": "write.precombine.field=version",
    "broken": "transformer.sql=SELECT nothing FROM <SRC>",
    "lacking": "write.partitionpath.field=elsewhere",
}


def test_rebuild_loads_each_target_by_its_newest_spec(spark, scratch_dir):
    from lakeload.plans.runs import rebuild_lake

    landing = f"{scratch_dir}/landing"
    rows = [(1, 1, "2024-01-05", "a"), (1, 3, "2024-02-05", "a"), (1, 2, "2024-01-09", "b"), (2, 1, "2024-01-01", None), (None, 1, "2024-01-01", "a"), (99, 1, "2024-01-01", "a")]
    spark.createDataFrame(rows, "id int, version int, day string, kind string").write.parquet(f"{landing}/LAND/A")
    spec = lambda target, op, properties, source="LAND/A": _spec(op, table=target, source=source, property_key=properties, target_key=target)
    steps = [
        spec("T1", "DELETE", "plain"), spec("T1", "UPSERT", "months"), spec("T2", "INSERT_OVERWRITE", "plain"), spec("T3", "DELETE", "plain"),
        spec("T4", "UPSERT", "keyless"), spec("T5", "INSERT", "keyless"), spec("T6", "INSERT", "broken"), spec("T7", "INSERT", "lacking"),
        spec("T8", "INSERT", "nowhere"), spec("T9", "INSERT", "plain", "LAND/B"), spec("T10", "INSERT_OVERWRITE", "months"),
    ]
    manifests = spark.createDataFrame(
        [("new.json", json.dumps({"steps": steps}), dt.datetime(2025, 1, 2)), ("old.json", json.dumps({"steps": [spec("T1", "INSERT", "broken")]}), dt.datetime(2025, 1, 1))],
        "manifest_key string, body string, uploaded_at timestamp_ntz",
    )
    properties = spark.createDataFrame(list(PROPERTIES.items()), "property_key string, body string")
    none = spark.createDataFrame([], "schema_key string, body string")
    got = {(r.target_key, r.partition): (r.succeeded, r.n_rows) for r in rebuild_lake(spark, manifests, properties, none, landing, f"{scratch_dir}/lake").collect()}
    empty = "kind=__HIVE_DEFAULT_PARTITION__"
    assert got == {
        ("T1", "m=2024-02/kind=a"): (True, 1), ("T1", f"m=2024-01/{empty}"): (True, 1), ("T2", None): (True, 6), ("T3", None): (True, 0),
        ("T4", None): (False, None), ("T5", None): (True, 6), ("T6", None): (False, None), ("T7", None): (False, None), ("T8", None): (False, None),
        ("T9", None): (False, None), ("T10", "m=2024-01/kind=a"): (True, 2), ("T10", "m=2024-01/kind=b"): (True, 1),
        ("T10", "m=2024-02/kind=a"): (True, 1), ("T10", f"m=2024-01/{empty}"): (True, 1),
    }
