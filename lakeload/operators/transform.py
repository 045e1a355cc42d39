"""Between read and write: the per-table SQL transform and conformance to the target schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_TOKEN = "<SRC>"


def sql_transform(df: DataFrame, sql: str | None, token: str = SOURCE_TOKEN) -> DataFrame:
    """Apply a table's SQL transform to the incoming batch.

    ``token`` in the SQL text stands for the batch. The batch is registered as a
    uniquely named temporary view of the batch's own session (inside ``foreachBatch``
    that is the micro-batch session) and the token is replaced by that name, so SQL
    text with braces or regexes needs no escaping. No SQL means no change. Other
    catalog tables may be joined.
    """
    if sql is None or not sql.strip():
        return df
    view = f"lakeload_src_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql.replace(token, f"`{view}`"))


class SchemaMismatch(ValueError):
    """The batch cannot be conformed to the declared target schema."""


def conform_schema(df: DataFrame, target: StructType, required: str = "fail") -> DataFrame:
    """Select, order and cast the batch's columns to the target schema.

    Extra columns are dropped; an absent nullable column becomes a typed null; an absent
    required column is rejected before anything runs. Casts follow the session's ANSI
    setting, so a value that does not fit fails the job rather than turning into null.
    With ``required="fail"`` a null in a required column fails the job; with
    ``required="keep"`` the caller splits such rows off (see :func:`split_required`).
    """
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
            if not field.nullable and required == "fail":
                c = F.when(
                    c.isNull(), F.raise_error(F.lit(f"null in required column {field.name}"))
                ).otherwise(c).cast(field.dataType)
            cols.append(c.alias(field.name))
        elif field.nullable:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(f"required column {field.name} is absent from the batch")
    return df.select(*cols)


def split_required(df: DataFrame, target: StructType) -> tuple[DataFrame, DataFrame]:
    """Rows whose required target columns are all non-null, and the rest."""
    required = [f.name for f in target.fields if not f.nullable and f.name in df.columns]
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return df.where(ok), df.where(~ok)
