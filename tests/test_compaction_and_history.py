"""Compaction, totals as of any date, and the version history of streamed upserts, each against a
plain loop. All rows are made up."""
import collections
import datetime as dt
import random

from lakeload.operators.asof import totals_as_of
from lakeload.operators.catalog import LakeTable, catalog_sync
from lakeload.operators.compact import compact, data_files, deal_rows
from lakeload.operators.writes import write_insert


def test_compaction_keeps_rows_and_can_be_finished(spark, scratch_dir):
    table = LakeTable(f"{scratch_dir}/t", "compacted", "compact_test_db", partition_by=("p",))
    rows = [(i, ["a", "b", None][i % 3] if i < 90 else "big") for i in range(400)] + [(1, "a")] * 2
    df = spark.createDataFrame(rows, "id int, p string")
    df.where("p IS NULL OR p <> 'big'").repartition(7).write.partitionBy("p").parquet(table.path)
    df.where("p = 'big'").coalesce(1).write.mode("append").partitionBy("p").parquet(table.path)
    spark.createDataFrame([(7, "calm")], "id int, p string").write.mode("append").partitionBy("p").parquet(table.path)
    catalog_sync(spark, table)
    schema = spark.table(table.qualified).schema
    files = lambda: {(r.p, r.file): r.n for r in data_files(spark, table, schema).collect()}
    before = files()
    assert {a["p"] for a in compact(spark, table, 100, publish=False)} == {"a", "b", None, "big"}
    assert files() == before  # stopped before anything was replaced
    assert compact(spark, table, 100) == []  # finishes that, and finds nothing more to do
    after = files()
    assert collections.Counter(p for p, _ in after) == {"a": 1, "b": 1, None: 1, "big": 4, "calm": 1}
    assert max(after.values()) <= 100 and {k for k in before if k[0] == "calm"} <= set(after)
    assert collections.Counter((r.id, r.p) for r in spark.table(table.qualified).collect()) == collections.Counter(rows + [(7, "calm")])


def stages_of(spark, work) -> list[int]:
    """How many stages each Spark job of some work has."""
    group, tracker = f"stages-{random.random()}", spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)]


def test_rows_are_not_shuffled_without_need(spark, scratch_dir):
    """Compaction finds each row's place without a shuffle, even where Spark doesn't know that the
    list of files is short. Rows of a partitioned table are copied without one."""
    table = LakeTable(f"{scratch_dir}/t", "dealt", "compact_test_db", partition_by=("p",))
    rows = spark.range(400).selectExpr("id", "CAST(id % 3 AS string) AS p")
    rows.repartition(5).write.partitionBy("p").parquet(table.path)
    catalog_sync(spark, table, rows.schema)
    schema, limit = spark.table(table.qualified).schema, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        _, _, dealt = deal_rows(spark, table, schema, 100)
        plan = dealt._jdf.queryExecution().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    copy = LakeTable(f"{scratch_dir}/copy", "copied", "compact_test_db", partition_by=("p",))
    stages = stages_of(spark, lambda: write_insert(spark.table(table.qualified), copy, laid_out=True))
    assert stages and set(stages) == {1}
    assert spark.table(copy.qualified).exceptAll(spark.table(table.qualified)).isEmpty() and spark.table(copy.qualified).count() == 400


def test_totals_as_of_every_date(spark):
    rng = random.Random(2)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(37)]
    rows = []
    for _ in range(300):
        a, b = sorted(rng.sample(range(38), 2))
        rows.append((rng.choice("xyz"), days[a], days[b] if b < 37 else None, rng.choice([None, 1, 5]), rng.randint(0, 99)))
    history = spark.createDataFrame(rows, "m string, valid_from date, valid_to date, units int, at int")
    dates = spark.createDataFrame([(d,) for d in days * 2], "as_of_date date")
    want = {}
    for day in days:
        for m in "xyz":
            live = [r for r in rows if r[0] == m and r[1] <= day and (r[2] is None or r[2] > day)]
            if live:
                want[(day, m)] = (len(live), sum(r[3] or 0 for r in live), max(r[4] for r in live))
    got = totals_as_of(history, dates, "m", {"total": "units"}, "at").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
