"""Data profiles of landed and shared tables, written as lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.catalog import LakeTable, read_back
from lakeload.operators.profile import profile_table
from lakeload.operators.writes import write_overwrite_table
from lakeload.session import new_lake_dir
from lakeload.sources.files import read_table

DATABASE = "lakeload_profiles"


def _write_profile(spark: SparkSession, profile: DataFrame, name: str) -> DataFrame:
    table = LakeTable(path=f"{new_lake_dir(spark, name)}/{name}", name=name, database=DATABASE)
    write_overwrite_table(profile, table)
    return read_back(spark, table)


def profile_lake_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every column of the transaction feed, written as a table."""
    profile = profile_table(read_table(spark, tables_dir, "investor_txn_changes"), exact=True)
    return _write_profile(spark, profile, "investor_txn_profile")


def profile_lake_table_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-pass profile of the transaction feed with approximate distinct counts."""
    return profile_table(read_table(spark, tables_dir, "investor_txn_changes"), exact=False, rsd=0.02)


def profile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of the shared orders table."""
    return profile_table(read_table(spark, tables_dir, "orders"), exact=True)
