import os

import pytest
from pyspark.sql import functions as F

from lakeload.operators.catalog import LakeTable, SchemaChangeRejected, read_back
from lakeload.operators.writes import (
    finish_pending_publishes,
    write_bulk_insert,
    write_delete,
    write_insert,
    write_overwrite_partitions,
    write_overwrite_table,
    write_upsert,
)

SCHEMA = "id long, seq int, part string, amount int, deleted boolean"


def _table(path, name, **kw):
    return LakeTable(path=path, name=name, database="lakeload_test", **kw)


def _keyed(path, name):
    return _table(path, name, keys=("id",), order_by=("seq",), partition_by=("part",))


def _files(path):
    out = {}
    for dirpath, _, names in os.walk(path.replace("file:", "")):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(dirpath, n)
                out[full] = os.path.getmtime(full)
    return out


def _state(spark, table):
    return sorted((r.id, r.seq, r.part, r.amount) for r in read_back(spark, table).collect())


def test_upsert_semantics(spark, scratch_dir):
    t = _keyed(f"{scratch_dir}/t", "upsert_semantics")
    first = spark.createDataFrame(
        [(1, 1, "a", 10, False), (2, 1, "a", 20, False), (3, 1, "b", 30, False), (4, 1, "c", 40, False)], SCHEMA
    )
    write_upsert(first, t, F.col("deleted"))
    c_files = {k: v for k, v in _files(t.path).items() if "part=c" in k}
    batch = spark.createDataFrame(
        [
            (1, 1, "a", 11, False),   # same seq as stored: incoming wins
            (2, 0, "a", 99, False),   # stale: loses
            (3, 2, "a", 31, False),   # moves from b to a; b becomes empty
            (5, 1, "b", 50, True),    # delete of an absent key: nothing
            (6, 1, "d", 60, False),   # new key, new partition
            (6, 2, "d", 61, False),   # two versions in one batch: newest wins
        ],
        SCHEMA,
    )
    res = write_upsert(batch, t, F.col("deleted"))
    assert _state(spark, t) == [(1, 1, "a", 11), (2, 1, "a", 20), (3, 2, "a", 31), (4, 1, "c", 40), (6, 2, "d", 61)]
    assert {p["part"] for p in res.partitions_removed} == {"b"}
    assert not os.path.exists(t.path.replace("file:", "") + "/part=b")
    assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {t.qualified}").collect()} == {"part=a", "part=c", "part=d"}
    assert {k: v for k, v in _files(t.path).items() if "part=c" in k} == c_files
    # Replaying the batch changes nothing.
    write_upsert(batch, t, F.col("deleted"))
    assert _state(spark, t) == [(1, 1, "a", 11), (2, 1, "a", 20), (3, 2, "a", 31), (4, 1, "c", 40), (6, 2, "d", 61)]
    # A delete that wins removes the key.
    write_upsert(spark.createDataFrame([(4, 5, "c", None, True)], SCHEMA), t, F.col("deleted"))
    assert 4 not in {r[0] for r in _state(spark, t)}


def test_upsert_null_key_fails_and_leaves_table(spark, scratch_dir):
    t = _keyed(f"{scratch_dir}/t", "upsert_null_key")
    write_upsert(spark.createDataFrame([(1, 1, "a", 1, False)], SCHEMA), t)
    with pytest.raises(Exception):
        write_upsert(spark.createDataFrame([(None, 2, "a", 2, False)], SCHEMA), t)
    assert _state(spark, t) == [(1, 1, "a", 1)]


def test_empty_batches_leave_table(spark, scratch_dir):
    t = _keyed(f"{scratch_dir}/t", "empty_batches")
    write_insert(spark.createDataFrame([(1, 1, "a", 1, False), (2, 1, "b", 2, False)], SCHEMA), t)
    empty = spark.createDataFrame([], SCHEMA)
    before = _state(spark, t)
    write_insert(empty, t)
    write_upsert(empty, t)
    write_delete(empty.select("id"), t)
    write_overwrite_partitions(empty, t)
    assert _state(spark, t) == before


def test_delete_only_rewrites_partitions_holding_keys(spark, scratch_dir):
    t = _keyed(f"{scratch_dir}/t", "delete_keys")
    write_insert(spark.createDataFrame([(1, 1, "a", 1, False), (2, 1, "b", 2, False), (3, 1, "b", 3, False)], SCHEMA), t)
    a_files = {k: v for k, v in _files(t.path).items() if "part=a" in k}
    write_delete(spark.createDataFrame([(2,), (3,), (99,)], "id long"), t)
    assert _state(spark, t) == [(1, 1, "a", 1)]
    assert {k: v for k, v in _files(t.path).items() if "part=a" in k} == a_files
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {t.qualified}").collect()] == ["part=a"]


def test_partition_values_keep_text(spark, scratch_dir):
    t = _table(f"{scratch_dir}/t", "partition_text", partition_by=("part",))
    write_insert(spark.createDataFrame([(1, 1, "007", 1, False), (2, 1, "", 2, False), (3, 1, None, 3, False)], SCHEMA), t)
    got = {r.id: r.part for r in read_back(spark, t).collect()}
    assert got == {1: "007", 2: None, 3: None}


def test_schema_evolution(spark, scratch_dir):
    t = _table(f"{scratch_dir}/t", "evolution", partition_by=("part",))
    write_insert(spark.createDataFrame([(1, "a")], "id long, part string"), t)
    write_insert(spark.createDataFrame([(2, "a", "x")], "id long, part string, extra string"), t)
    rows = {r.id: r.extra for r in read_back(spark, t).collect()}
    assert rows == {1: None, 2: "x"}
    with pytest.raises(SchemaChangeRejected):
        write_insert(spark.createDataFrame([(3, "a", 5)], "id long, part string, extra int"), t)
    assert read_back(spark, t).count() == 2


def test_overwrite_table_from_itself(spark, scratch_dir):
    t = _table(f"{scratch_dir}/t", "refresh_self")
    write_insert(spark.createDataFrame([(i, 1, "a", i, False) for i in range(10)], SCHEMA), t)
    write_overwrite_table(read_back(spark, t).where("id < 3"), t)
    assert sorted(r.id for r in read_back(spark, t).collect()) == [0, 1, 2]


def test_bulk_insert_files_sorted_and_bounded(spark, scratch_dir):
    import pyarrow.parquet as pq

    t = _table(f"{scratch_dir}/t", "bulk")
    rows = [((i * 7919) % 500, i % 3, "a", i, False) for i in range(500)]
    write_bulk_insert(spark.createDataFrame(rows, SCHEMA), t, ("id", "seq"), 60)
    files = _files(t.path)
    assert files
    total = 0
    for f in files:
        ids = pq.read_table(f).to_pydict()
        pairs = list(zip(ids["id"], ids["seq"]))
        assert len(pairs) <= 60
        assert pairs == sorted(pairs)
        total += len(pairs)
    assert total == 500


def test_interrupted_publish_is_finished(spark, scratch_dir):
    t = _keyed(f"{scratch_dir}/t", "recovery")
    write_upsert(spark.createDataFrame([(1, 1, "a", 1, False), (2, 1, "b", 2, False)], SCHEMA), t)
    batch = spark.createDataFrame([(2, 2, "c", 3, False), (3, 1, "a", 4, False)], SCHEMA)
    pending = write_upsert(batch, t, publish=False)
    assert pending.stage is not None
    assert _state(spark, t) == [(1, 1, "a", 1), (2, 1, "b", 2)]
    assert finish_pending_publishes(spark, t)
    assert _state(spark, t) == [(1, 1, "a", 1), (2, 2, "c", 3), (3, 1, "a", 4)]
    assert finish_pending_publishes(spark, t) == []
