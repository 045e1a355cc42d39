"""Order-insensitive comparison of a Spark result with SQL run by DuckDB over the
same Parquet tables."""
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql, tables_dir):
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    return cols, [tuple(r[c] for c in cols) for r in table.to_pylist()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canonical(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_as_sql(df, sql, tables_dir):
    cols, want = duckdb_rows(sql, tables_dir)
    assert df.columns == cols
    got = canonical(df.collect())
    want = canonical(want)
    assert len(got) == len(want)
    assert got == want
