"""Replaying the feed day by day in one pass gives exactly what applying one upsert
per landing date, in order, gives: checked against a plain sequential loop."""
import pytest
from lakeload.plans.txn import TXN_COLUMNS, TXN_TIE_BREAK, load_txn
from lakeload.plans.txn_lake import apply_txn_daily_batches

ORDER = ["updated_at", *TXN_TIE_BREAK]


def _rank(row):
    rest = [c for c in TXN_COLUMNS if c not in ORDER and c != "txn_id"]
    return tuple((row[c] is not None, row[c]) for c in ORDER + rest)


def sequential_daily_upserts(rows):
    """One upsert per landing date, applied one after another."""
    by_day = {}
    for r in rows:
        if r["txn_id"] is not None:
            by_day.setdefault(r["landed_at"].date(), []).append(r)
    table = {}
    for day in sorted(by_day):
        winners = {}
        for r in by_day[day]:
            k = r["txn_id"]
            if k not in winners or _rank(r) > _rank(winners[k]):
                winners[k] = r
        for k, w in winners.items():
            stored = table.get(k)
            if stored is not None and w["updated_at"] < stored["updated_at"]:
                continue
            if w["op"] == "D":
                table.pop(k, None)
            else:
                table[k] = w
    return table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_replay_matches_sequential_loop(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    rows = [r.asDict() for r in load_txn(spark, tables).collect()]
    want = sequential_daily_upserts(rows)
    got = apply_txn_daily_batches(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["txn_id"]]
        assert tuple(r[c] for c in TXN_COLUMNS) == tuple(w[c] for c in TXN_COLUMNS)
        assert r["txn_month"] == w["txn_date"].strftime("%Y-%m")
