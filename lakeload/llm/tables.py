"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeload.session import new_checkpoint_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet and read back.

    Cuts the lineage: what follows neither repeats the work nor depends on the executors
    that did it. The files go under ``spark.checkpoint.dir``, which every executor can
    reach, into a folder of their own that stays for as long as the result may be read.
    """
    path = new_checkpoint_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application, so that their Python
    workers can import it wherever the driver was started and whatever is installed there.

    Texts are long rows, so where the session still has the usual batch size for Python
    workers, it gets a smaller one.
    """
    if spark.conf.get(BATCH_CONF) == "10000":
        spark.conf.set(BATCH_CONF, "2000")
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        target = Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}-library"
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
