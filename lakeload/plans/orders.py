"""Ingestion jobs over the shared ``orders`` and ``lineitem`` tables.

They exercise the write operations on well-known data: the first slice (insert with a
SQL transform, then an aggregate through the catalog), a full refresh, a partition
overwrite and a bulk load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.catalog import LakeTable, read_back
from lakeload.operators.writes import (
    write_bulk_insert,
    write_delete,
    write_insert,
    write_overwrite_partitions,
    write_overwrite_table,
    write_upsert,
)
from lakeload.plans.pipeline import TableSpec, ingest_table
from lakeload.session import new_lake_dir
from lakeload.sources.files import read_table

DATABASE = "lakeload_orders"

# The first slice's transform: urgent orders, with the price as whole cents.
URGENT_ORDERS_TRANSFORM = """
SELECT *, CAST(ROUND(o_totalprice * 100) AS BIGINT) AS cents
FROM <SRC>
WHERE o_orderpriority = '1-URGENT'
"""

# Expected result of ingest_urgent_orders, stated over the raw orders table.
URGENT_ORDERS_BY_STATUS_SQL = """
SELECT o_orderstatus, COUNT(*) AS n_orders,
       CAST(SUM(CAST(ROUND(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders WHERE o_orderpriority = '1-URGENT' GROUP BY o_orderstatus
"""


def ingest_urgent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest urgent orders by INSERT with a SQL transform, register the table, and
    total it by status through the catalog."""
    spec = TableSpec(
        table_name="urgent_orders",
        op="INSERT",
        source_path=f"{tables_dir.rstrip('/')}/orders.parquet",
        target_path=f"{new_lake_dir(spark, 'urgent_orders')}/urgent_orders",
        database=DATABASE,
        step_name="urgent_orders_full",
        sql=URGENT_ORDERS_TRANSFORM,
    )
    ingest_table(spark, spec)
    return (
        read_back(spark, spec.table)
        .groupBy("o_orderstatus")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("cents").cast("bigint").alias("total_cents"))
    )


def orders_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all orders by INSERT, then overwrite the whole table with the urgent
    orders, computed from the table itself (so the overwrite must be staged)."""
    orders = read_table(spark, tables_dir, "orders")
    table = LakeTable(path=f"{new_lake_dir(spark, 'orders_refresh')}/orders", name="orders_refresh", database=DATABASE)
    write_insert(orders, table)
    urgent = read_back(spark, table).where(F.col("o_orderpriority") == "1-URGENT")
    write_overwrite_table(urgent, table)
    return read_back(spark, table).select(*orders.columns)


def orders_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write orders partitioned by status, then replace partition F only with the F
    orders whose key is below 100; the other partitions keep their files."""
    orders = read_table(spark, tables_dir, "orders")
    table = LakeTable(
        path=f"{new_lake_dir(spark, 'orders_by_status')}/orders",
        name="orders_by_status",
        database=DATABASE,
        partition_by=("o_orderstatus",),
    )
    write_insert(orders, table)
    batch = orders.where((F.col("o_orderstatus") == "F") & (F.col("o_orderkey") < 100))
    write_overwrite_partitions(batch, table)
    return read_back(spark, table).select(*orders.columns)


# Expected result of orders_partition_overwrite over the raw orders table.
ORDERS_PARTITION_OVERWRITE_SQL = """
SELECT * FROM orders WHERE o_orderstatus <> 'F' OR o_orderstatus IS NULL
UNION ALL
SELECT * FROM orders WHERE o_orderstatus = 'F' AND o_orderkey < 100
"""

ORDERS_FULL_REFRESH_SQL = "SELECT * FROM orders WHERE o_orderpriority = '1-URGENT'"


def lineitem_bulk_insert(spark: SparkSession, tables_dir: str, max_rows_per_file: int = 10_000) -> DataFrame:
    """Bulk-load lineitem into files sorted by (l_orderkey, l_linenumber) holding at
    most ``max_rows_per_file`` rows each, with no key check."""
    lineitem = read_table(spark, tables_dir, "lineitem")
    table = LakeTable(path=f"{new_lake_dir(spark, 'lineitem_bulk')}/lineitem", name="lineitem_bulk", database=DATABASE)
    write_bulk_insert(lineitem, table, ("l_orderkey", "l_linenumber"), max_rows_per_file)
    return read_back(spark, table).select(*lineitem.columns)


LINEITEM_BULK_INSERT_SQL = "SELECT * FROM lineitem"


def change_feed_totals(
    spark: SparkSession, initial: DataFrame, changes: DataFrame, delete_keys: DataFrame
) -> DataFrame:
    """Load a keyed order table, upsert a change batch into it, delete keys, and
    total the final table by status.

    The table is keyed by o_orderkey, ordered by ``seq`` and partitioned by
    o_orderstatus, so a change of status moves the row to another partition and a
    change with a smaller ``seq`` than the stored row loses.
    """
    table = LakeTable(
        path=f"{new_lake_dir(spark, 'orders_changes')}/orders",
        name="orders_changes",
        database=DATABASE,
        keys=("o_orderkey",),
        order_by=("seq",),
        partition_by=("o_orderstatus",),
    )
    write_insert(initial, table)
    write_upsert(changes, table)
    write_delete(delete_keys, table)
    return (
        read_back(spark, table)
        .groupBy("o_orderstatus")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("cents").cast("bigint").alias("total_cents"))
    )
