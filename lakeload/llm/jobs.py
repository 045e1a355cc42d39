"""The corpus jobs: each applies one operator, with its production settings, to a whole
input table found under ``tables_dir`` as ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm import (
    chat, language_model, licences, mixing, near_duplicates, neighbours, packing, personal_data, prefix_trie, quality,
    turn_repair, web_text, word_pieces,
)
from lakeload.llm.tables import saved, ship_library


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their quality counts and verdict, trusted text taken from labels."""
    weights = quality.gram_weights(docs, quality.trusted_sample(labels))
    return quality.quality_rules(docs, weights)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the keep-or-reject verdict of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judged_documents(docs, _table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    places = mixing.queue(_table(spark, tables_dir, "documents"))
    return places.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    packed = packing.packed_documents(_table(spark, tables_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and sums up what can be read back from each."""
    ship_library(conversations.sparkSession)
    return chat.read_back(chat.format_chats(conversations))


def licence_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licence of every document's whole text and of its single lines."""
    return licences.licence_scan(_table(spark, tables_dir, "documents"), licences.digests(spark))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by fixed patterns and a tagger trained on them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.personal_data(docs, personal_data.train_tagger(docs))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus."""
    return language_model.scored_documents(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return web_text.main_texts(_table(spark, tables_dir, "pages"))


def vector_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors of each vector whose id is a multiple of ``every``."""
    vectors = saved(neighbours.usable_vectors(_table(spark, tables_dir, "embeddings")), "vectors")
    return neighbours.nearest_neighbours(vectors, vectors.where(vectors["vec_id"] % every == 0))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return word_pieces.token_digests(_table(spark, tables_dir, "documents"), tokenizer_file(name="piece_bpe_32k.model"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation; ``conversations`` names all of them."""
    ship_library(turns.sparkSession)
    return turn_repair.repair_report(turns, conversations)


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All shared beginnings of conversations; ``conversations`` names all of them."""
    ship_library(turns.sparkSession)
    return prefix_trie.prefix_trie(turns, conversations)
