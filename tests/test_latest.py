import random
from decimal import Decimal

from pyspark.sql import functions as F

from lakeload.operators.latest import latest_per_key

SCHEMA = "id long, seq int, note string, amount decimal(12,2), attrs map<string,string>"


def _brute_force(rows):
    """Winner per key by sorting: greatest seq, then note, amount, sorted attrs (nulls lowest)."""
    def key(r):
        def nz(v):
            return (v is not None, v if v is not None else 0)
        attrs = sorted(r[4].items()) if r[4] is not None else None
        return (nz(r[1]), (r[2] is not None, r[2] or ""), nz(r[3]), (attrs is not None, attrs or []))
    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return best


def _rows():
    # Hand-built odd rows: ties on seq, null seq, null text, repeated rows, maps that differ only in order.
    raw = [
        (1, 1, "a", None, {"x": "1"}),
        (1, 2, None, 5, None),
        (1, 2, "b", 1, {"y": "2"}),
        (1, 2, "b", 1, {"a": "0"}),
        (2, None, "z", 3, None),
        (2, None, "z", 3, None),
        (3, 7, "q", None, {"k": "v", "a": "b"}),
        (3, 7, "q", None, {"a": "b", "k": "v"}),
        (4, 1, "only", 2, None),
    ]
    return [(a, b, c, Decimal(d) if d is not None else None, e) for a, b, c, d, e in raw]


def test_latest_matches_brute_force_under_any_order(spark):
    rows = _rows()
    expected = _brute_force(rows)
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
        got = {r.id: r for r in latest_per_key(df, ["id"], ["seq"]).collect()}
        assert set(got) == set(expected)
        for k, r in expected.items():
            g = got[k]
            assert (g.seq, g.note, g.amount) == (r[1], r[2], r[3])
            assert (g.attrs or None) == r[4] or sorted((g.attrs or {}).items()) == sorted((r[4] or {}).items())


def test_repeated_rows_do_not_change_winner(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    doubled = df.unionAll(df)
    a = sorted(map(tuple, latest_per_key(df, ["id"], ["seq"]).select("id", "seq", "note").collect()), key=str)
    b = sorted(map(tuple, latest_per_key(doubled, ["id"], ["seq"]).select("id", "seq", "note").collect()), key=str)
    assert a == b


def test_plan_is_a_partial_aggregate(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).drop("attrs")
    plan = latest_per_key(df, ["id"], ["seq"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert latest_per_key(df, ["id"], ["seq"]).count() == 0
    assert latest_per_key(df.where(F.lit(False)), ["id"], ["seq"]).columns == df.columns
