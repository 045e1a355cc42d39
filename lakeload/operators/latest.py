"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def _orderable(df: DataFrame, name: str) -> Column:
    """The column itself, or for a map its sorted entries, which can be compared."""
    if isinstance(df.schema[name].dataType, MapType):
        return F.array_sort(F.map_entries(F.col(name)))
    return F.col(name)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Ties go to the greatest ``tie_break`` columns, then to the greatest values of every
    remaining column in table order, so the winner never depends on row order and a
    repeated row never changes it. Nulls compare lowest everywhere.

    The winner is found by an aggregate, ``max`` over a struct of the ordering columns
    followed by the rest of the row, rather than by a window. The aggregate combines
    rows on the map side before the shuffle, so a key holding a large share of the rows
    is reduced in every task instead of being sorted whole in one task.
    """
    keys = list(keys)
    ordering = [c for c in list(order_by) + list(tie_break or []) if c not in keys]
    seen: set[str] = set()
    ordering = [c for c in ordering if not (c in seen or seen.add(c))]
    rest = [c for c in df.columns if c not in keys and c not in ordering]
    packed = ordering + rest
    names = {c: f"f{i}" for i, c in enumerate(packed)}
    winner = F.max(F.struct(*[_orderable(df, c).alias(names[c]) for c in packed])).alias("w")
    reduced = df.groupBy(*keys).agg(winner)
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif isinstance(df.schema[c].dataType, MapType):
            out.append(F.map_from_entries(F.col(f"w.{names[c]}")).alias(c))
        else:
            out.append(F.col(f"w.{names[c]}").alias(c))
    return reduced.select(*out)
