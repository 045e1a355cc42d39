"""Upserts and deletes that once lost rows: batches without winners, repeated stored keys,
null partitions, and stages left over by an interrupted write."""
import pytest
from pyspark.sql import functions as F

from lakeload.operators.catalog import LakeTable, read_back
from lakeload.operators.writes import finish_pending_publishes, write_delete, write_insert, write_upsert
from lakeload.session import new_lake_dir, unique_suffix

SHAPE = "id long, seq int, part string, gone boolean"


@pytest.fixture
def table(spark):
    def make(*parts):
        name = f"safety_{unique_suffix()}"
        return LakeTable(path=new_lake_dir(spark, name), name=name, keys=("id",), order_by=("seq",), partition_by=parts)

    return make


def rows(spark, table):
    return sorted(((r.id, r.seq, r.part) for r in read_back(spark, table).collect()), key=str)


def upsert(spark, table, *values, **options):
    batch = spark.createDataFrame([(*v, False) if len(v) == 3 else v for v in values], SHAPE)
    return write_upsert(batch, table, delete_when=F.col("gone"), **options)


def test_batches_without_winners_leave_an_unpartitioned_table(spark, table):
    t = table()
    upsert(spark, t, (1, 5, "a"), (2, 5, "a"))
    assert upsert(spark, t).rows_written == 0
    assert upsert(spark, t, (1, 4, "old")).rows_written == 0
    assert upsert(spark, t, (9, 9, "a", True)).rows_written == 0
    assert rows(spark, t) == [(1, 5, "a"), (2, 5, "a")]
    upsert(spark, t, (1, 6, "a", True), (2, 6, "a", True))
    assert rows(spark, t) == []


@pytest.mark.parametrize("parts", [(), ("part",)])
def test_repeated_stored_keys_are_one_key(spark, table, parts):
    t = table(*parts)
    write_insert(spark.createDataFrame([(1, s, p, False) for s, p in ((10, "a"), (12, "b"), (30, "c"))], SHAPE), t)
    assert upsert(spark, t, (1, 20, "d")).rows_written == 0
    assert (1, 30, "c") in rows(spark, t)
    assert upsert(spark, t, (1, 31, "d")).rows_written == 1
    assert rows(spark, t) == [(1, 31, "d")]


def test_rows_leave_the_null_partition(spark, table):
    t = table("part")
    upsert(spark, t, (1, 1, None), (3, 1, "b"))
    upsert(spark, t, (1, 2, "a"))
    assert rows(spark, t) == [(1, 2, "a"), (3, 1, "b")]
    upsert(spark, t, (2, 1, None))
    write_delete(spark.createDataFrame([(2,)], "id long"), t)
    assert rows(spark, t) == [(1, 2, "a"), (3, 1, "b")]


def test_old_stage_does_not_undo_a_newer_write(spark, table):
    t = table("part")
    upsert(spark, t, (1, 1, "a"))
    upsert(spark, t, (1, 2, "a"), publish=False)
    upsert(spark, t, (1, 3, "a"), (2, 1, "a"))
    finish_pending_publishes(spark, t)
    assert rows(spark, t) == [(1, 3, "a"), (2, 1, "a")]
