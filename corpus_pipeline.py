"""Prepares the raw documents for language-model training, stage by stage.

Junk goes first, so that nothing later is spent on it, then near duplicates. Personal data
is masked before sources are mixed to their target weights, and the mix is packed into
training sequences. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm import jobs, mixing, near_duplicates, packing, personal_data
from lakeload.llm.tables import saved, ship_library


def with_own_columns(stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Applies a stage while columns that it doesn't use have other names, so that none of them can
    clash with one that the stage makes for itself."""
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    return stage(docs.withColumnsRenamed(own)).withColumnsRenamed({new: old for old, new in own.items()})


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality rules accept. Null and empty texts go."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return with_own_columns(lambda d: jobs.judged_documents(d, labels).where("kept").select(d.columns), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one of smallest id."""
    ship_library(spark)
    return with_own_columns(near_duplicates.one_of_each, docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    ship_library(spark)
    return personal_data.masked(docs, personal_data.train_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source weight, some more than once, in the order of the mix."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and gives each piece its place in a training sequence."""
    ship_library(spark)
    return packing.packed_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table under ``sf_dir``. Further columns pass through to
    packing, whatever their names; an empty table gives an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
