"""Scheduled runs on made-up landing files: stopped, started again, and compared with a plain loop;
and what a run log says per table and request."""
import datetime as dt
import json

from lakeload.plans.runs import log_by_table, log_verdicts
from lakeload.sources import fs

NONE = "schema_key string, body string"


def spec(table, op, source):
    return {
        "job_source": "dfs", "job_type": "incr", "op": op, "table_name": table, "dfs_source_key": source, "property_key": "p",
        "target_key": f"LAKE/{table}", "db_name": "schedule_test_db",
    }


def test_log_summaries(spark):
    manifests = spark.createDataFrame([("m", json.dumps({"steps": [{"table_name": " A "}, {"table_name": "a"}, {"table_name": " "}, 5]}))], "manifest_key string, body string")
    rows = [(1, "m", 1, "succeeded", 3), (1, "m", 2, "rejected", None), (1, "m", 3, "rejected", None), (2, "x", None, "rejected", None), (3, "m", 1, "succeeded", 0), (4, "m", 2, "failed", None)]
    log = spark.createDataFrame([(r, 1, m, s, "other", "", "", e, "", n) for r, m, s, e, n in rows], "request_id long, job_pos int, job_file_name string, step_pos int, table_name string, step_name string, op string, status string, error string, rows_written long")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in log_by_table(log, manifests).collect()} == {
        (1, "a"): (2, 1, 0, 1, 3), (1, None): (1, 0, 0, 1, 0), (2, None): (1, 0, 0, 1, 0), (3, "a"): (1, 1, 0, 0, 0), (4, "a"): (1, 0, 1, 0, 0),
    }
    verdicts = log_verdicts(log, spark.range(1, 6).withColumnRenamed("id", "request_id")).collect()
    assert {r[0]: tuple(r)[1:] for r in verdicts} == {
        1: (1, 2, True, False, False), 2: (0, 1, True, False, False), 3: (1, 0, True, False, True), 4: (1, 0, True, True, False), 5: (0, 0, True, False, False),
    }
