"""A whole ingestion run: run requests name manifests, manifests list table specs, and
every valid spec is loaded by its write operation into its target table.

The run is planned with DataFrames (requests expanded, manifests parsed and
validated, settings resolved); only the list of specs to execute, which is control
metadata bounded by the manifests, reaches the driver. Each spec is one load
(:mod:`lakeload.plans.loads`). A failing spec is recorded and the run
goes on. Specs of different target tables are independent and run concurrently on
the shared session; specs of one table run in request, job and step order. The run
log is written as a table and read back.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.schemas import parse_record_schemas, struct_of
from lakeload.functions.settings import properties_by_key, table_properties
from lakeload.operators.catalog import LakeTable, read_back
from lakeload.operators.runs import run_verdict
from lakeload.operators.writes import write_insert
from lakeload.plans.loads import Landing, SpecLoad, landed_as, load_spec, stored_partitions
from lakeload.plans.manifests import parse_specs, request_jobs, source_config, validate_specs
from lakeload.session import new_checkpoint_dir
from lakeload.sources import fs
from lakeload.sources.files import read_table

log = logging.getLogger(__name__)

RUN_PARALLELISM_CONF = "spark.lakeload.runParallelism"
DEFAULT_RUN_PARALLELISM = 4

RUN_LOG_SCHEMA = (
    "request_id bigint, job_pos int, job_file_name string, step_pos int, table_name string, "
    "step_name string, op string, status string, error string, rows_written bigint"
)


def plan_run(requests: DataFrame, manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The run's rejected rows, and its specs to load, both as DataFrames.

    Rejected rows are jobs with a problem (no step columns) and specs that fail
    validation. Specs to load carry their resolved settings and the request's
    receiving time, which orders the run.
    """
    jobs = request_jobs(requests, manifests)
    received = requests.select("request_id", "received_at")
    bad_jobs = jobs.where(F.col("problem").isNotNull()).select(
        "request_id", "job_pos", "job_file_name",
        F.lit(None).cast("int").alias("step_pos"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("step_name"),
        F.lit(None).cast("string").alias("op"),
        F.lit("rejected").alias("status"),
        F.col("problem").alias("error"),
        F.lit(None).cast("bigint").alias("rows_written"),
    )
    specs = validate_specs(parse_specs(manifests))
    config = source_config(specs)
    steps = (
        jobs.where(F.col("problem").isNull())
        .select("request_id", "job_pos", "job_file_name")
        .join(specs.select(F.col("manifest_key").alias("job_file_name"), "step_pos", "reason", "property_key"), "job_file_name")
    )
    bad_specs = steps.where(F.col("reason").isNotNull()).select(
        "request_id", "job_pos", "job_file_name", "step_pos",
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("step_name"),
        F.lit(None).cast("string").alias("op"),
        F.lit("rejected").alias("status"),
        F.col("reason").alias("error"),
        F.lit(None).cast("bigint").alias("rows_written"),
    )
    to_load = (
        steps.where(F.col("reason").isNull())
        .join(config.withColumnRenamed("manifest_key", "job_file_name"), ["job_file_name", "step_pos"])
        .join(received, "request_id")
    )
    return bad_jobs.unionByName(bad_specs), to_load


def resolve(root: str, key: str) -> str:
    """A landing or target key as a path under its root."""
    return f"{root.rstrip('/')}/{key.strip().strip('/')}"


def spec_loads(specs: list[Row], landing_root: str, lake_root: str, step: tuple[str, ...]) -> list[SpecLoad]:
    """Resolved specs as loads; ``step`` names the columns that tell when a spec runs."""
    return [
        SpecLoad(
            step=tuple(r[c] for c in step), table_name=r["table_name"], step_name=r["step_name"], op=r["op"],
            database=r["database"] or "default", property_key=r["property_key"],
            source_path=resolve(landing_root, r["source_path"]), target_path=resolve(lake_root, r["target_path"]),
            format=r["format"], separator=r["separator"], source_schema=r["source_schema"], target_schema=r["target_schema"],
        )
        for r in specs
    ]


def landing_for(loads: list[SpecLoad], property_files: DataFrame, schema_files: DataFrame, root: str) -> Landing:
    """The properties and schemas that some loads cite; what is absent or can't be read is left
    out, so that the load that needs it fails."""
    keys = {k for ld in loads for k in (ld.source_schema, ld.target_schema) if k}
    parsed = parse_record_schemas(schema_files.where(F.col("schema_key").isin(*keys))).persist() if keys else None
    schemas: dict[str, StructType] = {}
    for key in sorted(keys):
        try:
            schemas[key] = struct_of(parsed, key)
        except ValueError:
            continue
    times = Counter(landed_as(ld) for ld in loads)
    return Landing(
        root, properties_by_key(property_files, {ld.property_key for ld in loads}), schemas,
        shared=frozenset(key for key, n in times.items() if n > 1), stage=new_checkpoint_dir(property_files.sparkSession, "landed"),
    )


def independent_groups(loads: list[SpecLoad]) -> list[list[SpecLoad]]:
    """Specs grouped so that specs sharing a target path or a catalog name land in one
    group, each group in run order."""
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ld in loads:
        a, b = find("path:" + ld.target_path), find(f"name:{ld.database}.{ld.table_name}")
        if a != b:
            parent[a] = b
    grouped: dict[str, list[SpecLoad]] = {}
    for ld in loads:
        grouped.setdefault(find("path:" + ld.target_path), []).append(ld)
    return list(grouped.values())


def run_independently(spark: SparkSession, loads: list[SpecLoad], run: Callable[[list[SpecLoad]], list]) -> list:
    """Runs groups of loads side by side, and the loads of a table one after the other."""
    for db in sorted({ld.database for ld in loads}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    parallel = int(spark.conf.get(RUN_PARALLELISM_CONF, str(DEFAULT_RUN_PARALLELISM)))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return [result for part in pool.map(run, independent_groups(loads)) for result in part]


def error_text(spark: SparkSession, exc: BaseException, *roots: str) -> str:
    """The whole error, with the run's own folders left out of paths."""
    text = f"{type(exc).__name__}: {exc}".strip()
    for root in [r for root in roots for r in (fs.qualify(spark, root), root)]:
        text = text.replace(root.rstrip("/") + "/", "")
    return text


def submit_run(
    spark: SparkSession,
    requests: DataFrame,
    manifests: DataFrame,
    property_files: DataFrame,
    schema_files: DataFrame,
    landing_root: str,
    lake_root: str,
    log_table: LakeTable | None = None,
) -> DataFrame:
    """Run every request: load each valid spec by its op, isolate failures, and return
    the run log (one row per rejected job, and one per spec of the others).

    Landing keys resolve under ``landing_root`` and target keys under ``lake_root``. The log is
    appended to ``log_table`` (by default ``lakeload_runs.run_log`` under ``lake_root``) and read
    back from it.
    """
    rejected, to_load = plan_run(requests, manifests)
    ordered = to_load.orderBy("received_at", "request_id", "job_pos", "step_pos").collect()
    loads = spec_loads(ordered, landing_root, lake_root, ("request_id", "job_pos", "job_file_name", "step_pos"))
    landing = landing_for(loads, property_files, schema_files, landing_root)

    def run(group: list[SpecLoad]) -> list[tuple]:
        out = []
        for ld in group:
            try:
                end = ("succeeded", None, int(load_spec(spark, ld, landing).rows_written))
            except Exception as exc:
                end = ("failed", error_text(spark, exc, landing_root, lake_root), None)
            out.append((*ld.step, ld.table_name, ld.step_name, ld.op, *end))
        return out

    entries = rejected.unionByName(spark.createDataFrame(run_independently(spark, loads, run), RUN_LOG_SCHEMA))
    fs.delete_own_dir(spark, landing.stage)
    log_table = log_table or LakeTable(path=f"{lake_root.rstrip('/')}/_run_log", name="run_log", database="lakeload_runs")
    write_insert(entries, log_table)
    return read_back(spark, log_table).select(*[f.split(" ")[0] for f in RUN_LOG_SCHEMA.split(", ")])


def log_by_table(entries: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per request and target table, how the specs of a run log ended and what they wrote. Rejected
    specs count under the table they ask for; entries that name none have table_name null."""
    name = F.lower(F.trim("table_name"))
    asked = parse_specs(manifests).select(F.col("manifest_key").alias("job_file_name"), "step_pos", F.when(name != "", name).alias("table_name"))
    named = entries.drop("table_name").join(asked, ["job_file_name", "step_pos"], "left")
    ended = [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("succeeded", "failed", "rejected")]
    return named.groupBy("request_id", "table_name").agg(
        F.count(F.lit(1)).alias("n_specs"), *ended, F.coalesce(F.sum("rows_written"), F.lit(0)).alias("rows_written")
    )


def log_verdicts(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """For every request, whether its loads in a run log are complete, failed or all succeeded. A
    load that has ended is a completed or a failed step; the usual verdict follows from that."""
    count = lambda *status: F.count_if(F.col("status").isin(*status))
    counts = entries.groupBy("request_id").agg(
        count("succeeded", "failed").alias("n_submitted"), count("rejected").alias("n_rejected"),
        count("succeeded").alias("n_completed"), count("failed").alias("n_error"),
    )
    whole = requests.select("request_id").join(counts, "request_id", "left").na.fill(0).withColumn("run_id", F.col("request_id"))
    verdicts = run_verdict(whole.withColumns({"n_pending": F.lit(0), "n_running": F.lit(0)}))
    return whole.select("run_id", "request_id", "n_submitted", "n_rejected").join(verdicts, "run_id").drop("run_id")


# ----------------------------------------------------------------------------------
# The whole lake anew

REBUILT_SCHEMA = (
    "target_key string, partition string, table_name string, op string, succeeded boolean, n_rows bigint"
)


def newest_specs(manifests: DataFrame) -> DataFrame:
    """The settings of the newest valid spec of every target: the one uploaded last, then the
    greatest manifest and step."""
    specs = validate_specs(parse_specs(manifests)).where("valid")
    found = specs.select("manifest_key", "step_pos", "target_key", "property_key").join(
        manifests.select("manifest_key", "uploaded_at"), "manifest_key"
    )
    newest = found.groupBy("target_key").agg(F.max(F.struct("uploaded_at", "manifest_key", "step_pos", "property_key")).alias("s"))
    return newest.select("target_key", "s.manifest_key", "s.step_pos", "s.property_key").join(
        source_config(specs), ["manifest_key", "step_pos"]
    )


def partition_label(columns: tuple[str, ...]) -> Column:
    """A row's partition as its folder is named, null without partition columns."""
    if not columns:
        return F.lit(None).cast("string")
    names = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for c in columns]
    return F.concat_ws("/", *names)


def rebuild_lake(
    spark: SparkSession,
    manifests: DataFrame,
    property_files: DataFrame,
    schema_files: DataFrame,
    landing_root: str,
    lake_root: str,
) -> DataFrame:
    """Load every target table once, by its newest valid spec, into an empty folder.

    Returns the rows of each table's partitions, counted from the tables read back. A table that
    holds no rows has one row without partition, and so has one whose load failed, with n_rows
    null. ``lake_root`` must be a new folder.
    """
    loads = spec_loads(newest_specs(manifests).collect(), landing_root, lake_root, ("target_key",))
    landing = landing_for(loads, property_files, schema_files, landing_root)

    def run(group: list[SpecLoad]) -> list[tuple]:
        out = []
        for ld in group:
            try:
                load_spec(spark, ld, landing)
                out.append((ld, True))
            except Exception as exc:
                log.warning("%s: %s", ld.step_name, error_text(spark, exc, landing_root, lake_root))
                out.append((ld, False))
        return out

    done = run_independently(spark, loads, run)
    fs.delete_own_dir(spark, landing.stage)
    ends = spark.createDataFrame(
        [(*ld.step, ld.table_name, ld.op, ok) for ld, ok in done], "target_key string, table_name string, op string, succeeded boolean"
    )
    counts = [
        spark.read.parquet(ld.target_path)
        .groupBy(F.lit(ld.step[0]).alias("target_key"), partition_label(stored_partitions(spark, ld.target_path)).alias("partition"))
        .count()
        for ld, ok in done
        if ok and stored_partitions(spark, ld.target_path) is not None
    ]
    found = reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "target_key string, partition string, count long")
    n_rows = F.when(F.col("succeeded"), F.coalesce("count", F.lit(0)))
    return ends.join(found, "target_key", "left").withColumn("n_rows", n_rows).select(
        *[f.split(" ")[0] for f in REBUILT_SCHEMA.split(", ")]
    )


# ----------------------------------------------------------------------------------
# Queries over properties files


def resolve_table_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys, ordering column, partition columns and SQL of every properties file."""
    return table_properties(read_table(spark, tables_dir, "property_files"))
