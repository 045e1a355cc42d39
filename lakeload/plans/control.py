"""Jobs over the control data of ingestion runs: submission reports and step polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import runs
from lakeload.sources.files import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submission_reports")


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "step_state_polls")


def flatten_submission_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reported step, accepted or rejected."""
    return runs.flatten_reports(_reports(spark, tables_dir))


def latest_step_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known state of every polled step."""
    return runs.latest_states(_polls(spark, tables_dir))


def step_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's steps counted by state bucket."""
    return runs.step_state_counts(_reports(spark, tables_dir), _polls(spark, tables_dir))


def run_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed / error / strict success verdict of every run."""
    return runs.run_verdict(runs.step_state_counts(_reports(spark, tables_dir), _polls(spark, tables_dir)))


def run_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary of run outcomes and step counts."""
    reports = _reports(spark, tables_dir)
    counts = runs.step_state_counts(reports, _polls(spark, tables_dir))
    verdicts = runs.run_verdict(counts)
    per_run = (
        reports.select("run_id", F.to_date("reported_at").alias("report_date"))
        .join(counts, "run_id")
        .join(verdicts, "run_id")
    )
    return per_run.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if("completed").alias("n_completed"),
        F.count_if("error").alias("n_error"),
        F.count_if("all_succeeded").alias("n_all_succeeded"),
        F.sum("n_submitted").cast("bigint").alias("n_steps_submitted"),
        F.sum("n_rejected").cast("bigint").alias("n_steps_rejected"),
    )


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue time and run time of every polled step."""
    return runs.step_durations(_polls(spark, tables_dir))


# ----------------------------------------------------------------------------------
# Expected results, stated in SQL over the raw tables

FLATTEN_SUBMISSION_REPORTS_SQL = """
WITH j AS (SELECT run_id, UNNEST(result) AS job, generate_subscripts(result, 1) AS job_pos FROM submission_reports),
     s AS (SELECT run_id, job_pos, UNNEST(job.steps) AS step, generate_subscripts(job.steps, 1) AS step_pos FROM j)
SELECT run_id, CAST(job_pos AS INTEGER) AS job_pos, CAST(step_pos AS INTEGER) AS step_pos,
       step.status AS status, step.step_id AS step_id, step.error AS error
FROM s
"""

LATEST_STEP_STATE_SQL = """
WITH d AS (SELECT DISTINCT step_id, polled_at, state FROM step_state_polls),
     r AS (SELECT *, CASE state WHEN 'PENDING' THEN 1 WHEN 'RUNNING' THEN 2 WHEN 'CANCEL_PENDING' THEN 3
                  WHEN 'COMPLETED' THEN 4 WHEN 'CANCELLED' THEN 5 WHEN 'FAILED' THEN 6 WHEN 'INTERRUPTED' THEN 7
                  ELSE 0 END AS rk FROM d WHERE state IS NOT NULL),
     w AS (SELECT step_id, state, polled_at,
                  ROW_NUMBER() OVER (PARTITION BY step_id ORDER BY polled_at DESC, rk DESC, state DESC) AS rn FROM r),
     n AS (SELECT step_id, count(state) AS n_polls FROM d GROUP BY step_id)
SELECT n.step_id, w.state, w.polled_at AS last_polled_at, n.n_polls
FROM n LEFT JOIN w ON w.step_id = n.step_id AND w.rn = 1
"""

STEP_STATE_COUNTS_SQL = f"""
WITH steps AS ({FLATTEN_SUBMISSION_REPORTS_SQL}),
     latest AS ({LATEST_STEP_STATE_SQL}),
     j AS (SELECT s.run_id, s.status = 'success' AS acc, CASE WHEN s.status = 'success' THEN l.state END AS st
           FROM steps s LEFT JOIN latest l ON s.step_id = l.step_id),
     c AS (SELECT run_id,
             count(*) FILTER (WHERE acc) AS n_submitted,
             count(*) FILTER (WHERE acc IS NOT TRUE) AS n_rejected,
             count(*) FILTER (WHERE acc AND st = 'PENDING') AS n_pending,
             count(*) FILTER (WHERE acc AND st = 'RUNNING') AS n_running,
             count(*) FILTER (WHERE acc AND st = 'COMPLETED') AS n_completed,
             count(*) FILTER (WHERE acc AND st IN ('CANCEL_PENDING','CANCELLED','FAILED','INTERRUPTED')) AS n_error,
             count(*) FILTER (WHERE acc AND (st IS NULL OR st NOT IN ('PENDING','RUNNING','COMPLETED','CANCEL_PENDING','CANCELLED','FAILED','INTERRUPTED'))) AS n_unknown
           FROM j GROUP BY run_id)
SELECT r.run_id,
       coalesce(n_submitted, 0) AS n_submitted, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_pending, 0) AS n_pending, coalesce(n_running, 0) AS n_running,
       coalesce(n_completed, 0) AS n_completed, coalesce(n_error, 0) AS n_error,
       coalesce(n_unknown, 0) AS n_unknown
FROM submission_reports r LEFT JOIN c USING (run_id)
"""

RUN_VERDICT_SQL = f"""
SELECT run_id,
       CASE WHEN n_pending > 0 THEN false WHEN n_error > 0 THEN true WHEN n_completed = n_submitted THEN true
            WHEN n_running > 0 THEN false ELSE true END AS completed,
       CASE WHEN n_pending > 0 THEN false WHEN n_error > 0 THEN true ELSE false END AS error,
       n_submitted > 0 AND n_rejected = 0 AND n_completed = n_submitted AS all_succeeded
FROM ({STEP_STATE_COUNTS_SQL})
"""

RUN_HISTORY_DAILY_SQL = f"""
SELECT CAST(r.reported_at AS DATE) AS report_date, count(*) AS n_runs,
       count(*) FILTER (WHERE v.completed) AS n_completed, count(*) FILTER (WHERE v.error) AS n_error,
       count(*) FILTER (WHERE v.all_succeeded) AS n_all_succeeded,
       CAST(sum(c.n_submitted) AS BIGINT) AS n_steps_submitted, CAST(sum(c.n_rejected) AS BIGINT) AS n_steps_rejected
FROM submission_reports r JOIN ({STEP_STATE_COUNTS_SQL}) c USING (run_id) JOIN ({RUN_VERDICT_SQL}) v USING (run_id)
GROUP BY 1
"""

STEP_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT step_id, polled_at, state FROM step_state_polls WHERE state IS NOT NULL),
     e AS (SELECT step_id, polled_at, state,
                  ROW_NUMBER() OVER (PARTITION BY step_id ORDER BY polled_at,
                     CASE state WHEN 'COMPLETED' THEN 1 WHEN 'CANCELLED' THEN 2 WHEN 'FAILED' THEN 3 ELSE 4 END DESC) AS rn
           FROM d WHERE state IN ('COMPLETED','CANCELLED','FAILED','INTERRUPTED')),
     a AS (SELECT step_id, min(polled_at) AS first_seen_at, min(polled_at) FILTER (WHERE state = 'RUNNING') AS started_at
           FROM d GROUP BY step_id)
SELECT a.step_id, a.first_seen_at, a.started_at, e.polled_at AS ended_at, e.state AS final_state,
       CAST(floor(date_diff('microsecond', a.first_seen_at, a.started_at) / 1000000) AS BIGINT) AS queue_seconds,
       CAST(floor(date_diff('microsecond', a.started_at, e.polled_at) / 1000000) AS BIGINT) AS run_seconds
FROM a LEFT JOIN e ON e.step_id = a.step_id AND e.rn = 1
"""
