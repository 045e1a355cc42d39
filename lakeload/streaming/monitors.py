"""Continuous monitors of ingestion runs, fed by the stream of step-state polls.

Polls may arrive late and out of order, and none may be dropped, so the streams keep
their aggregation state without a watermark: repeated polls are removed by a
streaming ``dropDuplicates`` and each step's latest state is a streaming ``max`` over
(polled_at, state rank). Every micro-batch emits the steps whose state changed
(update mode), which ``foreachBatch`` merges into a lake table keyed by step. The
verdict monitor then recomputes the verdict of the runs those steps belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.catalog import LakeTable
from lakeload.operators.runs import counts_by_run, flatten_reports, run_verdict, state_rank
from lakeload.operators.writes import write_upsert

# Latest-state tables are split into this many hash buckets of step_id, so a
# micro-batch rewrites the buckets it touches rather than one file holding all steps.
STATE_BUCKETS = 16
SEQ = "_batch_seq"


def latest_state_updates(polls: DataFrame) -> DataFrame:
    """Streaming latest state per step: emits, per micro-batch, the steps whose
    state, last poll time or poll count changed."""
    distinct = polls.select("step_id", "polled_at", "state").dropDuplicates(["step_id", "polled_at", "state"])
    stated = F.col("state").isNotNull()
    latest = F.max(F.when(stated, F.struct(F.col("polled_at"), state_rank(F.col("state")).alias("r"), F.col("state"))))
    return distinct.groupBy("step_id").agg(latest.alias("w"), F.count("state").alias("n_polls"))


def state_table(path: str, name: str, database: str) -> LakeTable:
    return LakeTable(
        path=path, name=name, database=database, keys=("step_id",), order_by=(SEQ,), partition_by=("bucket",)
    )


def _state_rows(updates: DataFrame, batch_id: int) -> DataFrame:
    return updates.select(
        "step_id",
        F.col("w.state").alias("state"),
        F.col("w.polled_at").alias("last_polled_at"),
        F.col("n_polls").cast("bigint").alias("n_polls"),
        F.lit(batch_id).cast("bigint").alias(SEQ),
        F.pmod(F.xxhash64("step_id"), F.lit(STATE_BUCKETS)).cast("int").alias("bucket"),
    )


class StepStateSink:
    """``foreachBatch`` sink merging changed step states into the state table.
    A replayed batch carries the same sequence number and rewrites the same rows."""

    def __init__(self, table: LakeTable):
        self.table = table

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        write_upsert(_state_rows(updates, batch_id), self.table)


class RunVerdictSink(StepStateSink):
    """Merges changed step states, then recomputes the verdict of every run holding
    one of those steps and merges it into the verdict table."""

    def __init__(self, states: LakeTable, verdicts: LakeTable, reports: DataFrame):
        super().__init__(states)
        self.verdicts = verdicts
        self.reports = reports

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        rows = _state_rows(updates, batch_id)
        write_upsert(rows, self.table)
        steps = flatten_reports(self.reports).select("run_id", "step_id")
        changed = rows.select("step_id")
        runs = steps.join(changed, "step_id", "left_semi").select("run_id").distinct()
        affected = self.reports.join(runs, "run_id", "left_semi")
        states = spark.read.schema(_state_schema()).option("basePath", self.table.path).parquet(self.table.path)
        verdicts = run_verdict(counts_by_run(affected, states)).withColumn(SEQ, F.lit(batch_id).cast("bigint"))
        write_upsert(verdicts, self.verdicts)


def _state_schema() -> str:
    return "step_id string, state string, last_polled_at timestamp_ntz, n_polls bigint, _batch_seq bigint, bucket int"


def verdict_table(path: str, name: str, database: str) -> LakeTable:
    return LakeTable(path=path, name=name, database=database, keys=("run_id",), order_by=(SEQ,))


def start_verdicts(spark: SparkSession, reports: DataFrame, verdicts: LakeTable) -> None:
    """Verdicts before any poll is seen: every accepted step in an unknown state."""
    none = spark.createDataFrame([], "step_id string, state string")
    initial = run_verdict(counts_by_run(reports, none)).withColumn(SEQ, F.lit(-1).cast("bigint"))
    write_upsert(initial, verdicts)
