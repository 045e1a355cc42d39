"""Table transforms of the kinds a properties file may carry, each run through the
per-table SQL hook (:func:`lakeload.operators.transform.sql_transform`) on the
transaction feed: a lookup join, grouped totals with subtotals, per-key windows,
a top-k report, set operations and scalar functions. Each is the batch-side SQL of
a table load, so a table's transform can do any of these between read and write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.settings import properties_by_key
from lakeload.operators.transform import sql_transform
from lakeload.plans.manifests import parse_specs, source_config, validate_specs
from lakeload.plans.nav import NAV_COLUMNS, classify_lines, good_lines
from lakeload.plans.txn import load_txn
from lakeload.sources.files import read_table

# Lookup join: every keyed transaction row with its scheme's house and category.
JOIN_SQL = """
SELECT t.txn_id, t.scheme_code, s.fund_house, s.category, t.amount, t.updated_at
FROM <SRC> t JOIN fund_schemes s ON t.scheme_code = s.scheme_code
WHERE t.txn_id IS NOT NULL
"""

# Grouped totals per scheme and status, with per-scheme subtotals and a grand total.
AGGREGATE_SQL = """
SELECT scheme_code, status, count(*) AS n_rows, count(DISTINCT folio_no) AS n_folios,
       sum(amount) AS total_amount
FROM <SRC>
GROUP BY ROLLUP (scheme_code, status)
"""

# Per transaction key: how many versions landed, and each version's previous amount.
WINDOW_SQL = """
SELECT txn_id, updated_at, landed_at, source_file, amount,
       count(*) OVER (PARTITION BY txn_id) AS n_versions,
       lag(amount) OVER (PARTITION BY txn_id
                         ORDER BY updated_at, landed_at, source_file, amount NULLS FIRST) AS prev_amount
FROM <SRC>
WHERE txn_id IS NOT NULL
"""

# The ten largest landed amounts.
TOPK_SQL = """
SELECT txn_id, scheme_code, amount, updated_at, source_file
FROM <SRC>
WHERE amount IS NOT NULL
ORDER BY amount DESC, txn_id ASC NULLS FIRST, updated_at DESC, source_file DESC
LIMIT 10
"""

# Keys delivered in 2024 files and later files: in both, only in 2024, only later.
SETOPS_SQL = """
SELECT txn_id, 'both' AS delivered FROM (
  SELECT txn_id FROM <SRC> WHERE year(landed_at) = 2024
  INTERSECT
  SELECT txn_id FROM <SRC> WHERE year(landed_at) > 2024)
UNION ALL
SELECT txn_id, 'only_2024' AS delivered FROM (
  SELECT txn_id FROM <SRC> WHERE year(landed_at) = 2024
  EXCEPT
  SELECT txn_id FROM <SRC> WHERE year(landed_at) > 2024)
UNION ALL
SELECT txn_id, 'only_later' AS delivered FROM (
  SELECT txn_id FROM <SRC> WHERE year(landed_at) > 2024
  EXCEPT
  SELECT txn_id FROM <SRC> WHERE year(landed_at) = 2024)
"""

# String, date, arithmetic and array functions on each landed row.
SCALARS_SQL = """
SELECT txn_id,
       upper(trim(txn_type)) AS txn_type,
       year(txn_date) AS txn_year,
       month(txn_date) AS txn_month_no,
       datediff(CAST(updated_at AS DATE), txn_date) AS days_to_update,
       CAST(round(amount * 100) AS BIGINT) AS amount_cents,
       abs(units) AS abs_units,
       length(remarks) AS remarks_length,
       CASE WHEN remarks IS NULL THEN NULL ELSE size(split(trim(remarks), ' ')) END AS remarks_words,
       CASE WHEN remarks IS NULL THEN NULL ELSE element_at(split(trim(remarks), ' '), 1) END AS first_word,
       coalesce(channel, 'UNKNOWN') AS channel
FROM <SRC>
"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_txn(spark, tables_dir)


def sql_transform_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows joined to the scheme master inside the transform; the master is a
    catalog view the transform refers to by name."""
    read_table(spark, tables_dir, "fund_schemes").createOrReplaceTempView("fund_schemes")
    return sql_transform(_feed(spark, tables_dir), JOIN_SQL)


def sql_transform_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_transform(_feed(spark, tables_dir), AGGREGATE_SQL)


def sql_transform_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_transform(_feed(spark, tables_dir), WINDOW_SQL)


def sql_transform_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_transform(_feed(spark, tables_dir), TOPK_SQL)


def sql_transform_setops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_transform(_feed(spark, tables_dir), SETOPS_SQL)


def sql_transform_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_transform(_feed(spark, tables_dir), SCALARS_SQL)


# ----------------------------------------------------------------------------------
# Expected results, stated in SQL over the raw tables

def _over_feed(sql: str) -> str:
    return sql.replace("<SRC>", "investor_txn_changes")


JOIN_EXPECTED_SQL = _over_feed(JOIN_SQL)
AGGREGATE_EXPECTED_SQL = _over_feed(AGGREGATE_SQL)
WINDOW_EXPECTED_SQL = _over_feed(WINDOW_SQL)
TOPK_EXPECTED_SQL = _over_feed(TOPK_SQL)
SETOPS_EXPECTED_SQL = _over_feed(SETOPS_SQL)
SCALARS_EXPECTED_SQL = """
SELECT txn_id,
       upper(trim(txn_type)) AS txn_type,
       year(txn_date) AS txn_year,
       month(txn_date) AS txn_month_no,
       date_diff('day', txn_date, CAST(updated_at AS DATE)) AS days_to_update,
       CAST(round(amount * 100) AS BIGINT) AS amount_cents,
       abs(units) AS abs_units,
       length(remarks) AS remarks_length,
       CASE WHEN remarks IS NULL THEN NULL ELSE len(string_split(trim(remarks), ' ')) END AS remarks_words,
       CASE WHEN remarks IS NULL THEN NULL ELSE string_split(trim(remarks), ' ')[1] END AS first_word,
       coalesce(channel, 'UNKNOWN') AS channel
FROM investor_txn_changes
"""


# The table that holds what lands in each folder; vendor files are read line by line.
LANDED_TABLES = {
    "LANDING_DATA/INVESTOR_TXN": "investor_txn_changes",
    "LANDING_DATA/FOLIO_MASTER": "folio_snapshots",
    "LANDING_DATA/SCHEME_MASTER": "fund_schemes",
    "LANDING_DATA/MUTUAL_FUND": "fund_schemes",
    "LANDING_DATA/SIP_REGISTRATIONS": "sip_registrations",
    "LANDING_DATA/BROKERAGE_PAYOUTS": "brokerage_payouts",
}


def landed_rows(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame | None:
    """The rows that land in a folder, or None for a folder without data."""
    if folder in LANDED_TABLES:
        return read_table(spark, tables_dir, LANDED_TABLES[folder])
    files = read_table(spark, tables_dir, "nav_csv_files").where(F.col("file_path").startswith(folder + "/"))
    return None if files.isEmpty() else good_lines(classify_lines(files)).select(*NAV_COLUMNS)


def sql_transform_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table's own SQL, as its properties file has it, applied to the rows the table
    receives.

    One row per landing folder and properties file that valid specs name together: the SQL, the
    partition columns, the columns that come out, the rows going in and coming out, and what is
    wrong if the SQL can't run (then nothing comes out). All rows are counted in one job.
    """
    specs = validate_specs(parse_specs(read_table(spark, tables_dir, "job_manifests"))).where("valid")
    named = source_config(specs).join(specs.select("manifest_key", "step_pos", "property_key"), ["manifest_key", "step_pos"])
    named = named.select("table_name", "source_path", "property_key").distinct().orderBy("source_path", "property_key").collect()
    properties = properties_by_key(read_table(spark, tables_dir, "property_files"), {r.property_key for r in named})
    batches = {folder: landed_rows(spark, tables_dir, folder) for folder in {r.source_path for r in named}}

    described, counts, counted = [], [], {}

    def count(df: DataFrame, *what: str) -> int:
        """Number under which the rows of ``df`` are counted, once for the same SQL and rows."""
        if what not in counted:
            counted[what] = len(counted)
            counts.append(df.select(F.lit(counted[what]).alias("id")))
        return counted[what]

    for r in named:
        props, batch, out, problem = properties.get(r.property_key), batches[r.source_path], None, None
        if props is None:
            problem = "the properties file is absent"
        elif batch is None:
            problem = "nothing has landed"
        else:
            try:
                out = sql_transform(batch, props.sql)
            except AnalysisException as exc:
                problem = exc.getCondition() or "the SQL is invalid"
        described.append(
            (
                r.table_name, r.property_key, props and props.sql, list(props.partition_by) if props else None,
                out.columns if out is not None else None, problem,
                count(batch, r.source_path) if batch is not None else None,
                count(out, r.source_path, props.sql or "") if out is not None else None,
            )
        )
    info = spark.createDataFrame(
        described,
        "table_name string, property_key string, transform_sql string, partition_by array<string>, "
        "output_columns array<string>, problem string, rows_before int, rows_after int",
    )
    none = spark.createDataFrame([], "id int")
    totals = reduce(DataFrame.unionByName, counts, none).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    for side, name in (("rows_before", "rows_in"), ("rows_after", "rows_out")):
        info = info.join(totals.select(F.col("id").alias(side), F.col("n").alias(name)), side, "left")
    rows = [F.when(F.col(side).isNotNull(), F.coalesce(name, F.lit(0))).alias(name) for side, name in (("rows_before", "rows_in"), ("rows_after", "rows_out"))]
    return info.select("table_name", "property_key", "transform_sql", "partition_by", "output_columns", "problem", *rows)
