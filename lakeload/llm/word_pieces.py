"""Encodes texts as ids of a SentencePiece model and decodes them again.

The model writes every space as a marker and never learns a piece with a marker after
another character. So no piece crosses from one marked word (markers and the word behind
them) into the next, and a word is cut into the same pieces wherever it stands. Each task
keeps a table of the distinct marked words it has met, has the library cut each of them once,
and puts the ids of a text together from the table by position. The table stays in its task:
joining words across tasks would move every word of the corpus twice to save a few percent of
the cutting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: Words a task remembers before it starts its table anew, and bytes of text cut in one go.
#: Both bound memory only; results don't depend on them.
REMEMBERED, CHUNK = 500_000, 4_000_000


def words_stand_alone(model: SentencePieceProcessor) -> bool:
    """Whether the pieces of a text are those of its marked words one after the other: no piece
    has a marker behind another character, a first marker is added, and texts aren't rewritten."""
    pieces = (model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size()))
    return not any(MARK in p for p in pieces) and model.normalize("  ﬁ\n x ") == "▁▁▁ﬁ\n▁x▁"


class WordTable:
    """Ids of distinct marked words, a space standing for each marker."""

    def __init__(self, model: SentencePieceProcessor):
        self.model, self.known = model, {}
        self.alone = [model.piece_to_id(MARK)]

    def ids(self, words: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [w for w in words if w not in self.known]
        # The library adds the first marker itself, but not to an empty text.
        self.known.update(zip(new, self.model.encode([w[1:] for w in new], num_threads=1)))
        if " " in self.known:
            self.known[" "] = self.alone
        return list(map(self.known.__getitem__, words))


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The marked words of all texts, and the bounds of each text in that list."""
    spaced = pc.replace_substring(texts, MARK, " ")
    spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 0), "", pc.binary_join_element_wise("", spaced, " "))
    spaced = spaced.cast(pa.large_string())
    bounds = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[: bounds[-1]]
    space = data == 32
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    opens[: bounds[0]] = False
    starts = np.flatnonzero(opens)
    offsets = np.append(starts, bounds[-1]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), spaced.buffers()[2] or pa.py_buffer(b""))
    return words, np.searchsorted(starts, bounds)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about CHUNK bytes, a longer text alone."""
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
        yield texts[first:last]
        first = last


def _from_table(texts: pa.Array, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each text, and all ids."""
    words, bounds = marked_words(texts)
    if not len(words):
        return np.zeros(len(texts), np.int64), np.empty(0, np.int32)
    distinct = words.dictionary_encode()
    ids = table.ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    pool = np.fromiter(chain.from_iterable(ids), np.int32, size.sum())
    at = distinct.indices.to_numpy()
    count = size[at]
    ends = np.append(0, np.cumsum(count))
    # Every id's place in the pool: where its word begins there, plus its place in the word.
    shift = (np.cumsum(size) - size)[at] - ends[:-1]
    return np.diff(ends[bounds]), pool[np.arange(ends[-1]) + np.repeat(shift, count)]


def encoded(docs: DataFrame, model_file: str, end: bool = True) -> DataFrame:
    """doc_id and ids (array of int) of every whole text of ``docs``.

    The ids are those that the library gives for the text, followed by the end id if ``end``.
    Null and empty texts have no other id. Rows are kept as they are, repeated ones and those
    without doc_id included; further columns are left out. A model whose pieces may cross
    markers, or that rewrites texts, cuts whole texts instead of words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        table = WordTable(model) if words_stand_alone(model) else None
        for batch in batches:
            first = 0
            for texts in _slices(batch.column(1).fill_null("")):
                if table is not None:
                    count, ids = _from_table(texts, table)
                else:
                    found = model.encode(texts.to_pylist(), num_threads=1)
                    count = np.array([len(x) for x in found], np.int64)
                    ids = np.fromiter(chain.from_iterable(found), np.int32, count.sum())
                if end:
                    ids = np.insert(ids, np.cumsum(count), model.eos_id())
                    count = count + 1
                offsets = np.append(0, np.cumsum(count)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(texts)], lists], ["doc_id", "ids"])
                first += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and text of every row of ``tokens``, the text as the library decodes the
    ids. Null ids give an empty text; further columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            lists = batch.column(1)
            ids, ends = lists.flatten().to_numpy().tolist(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)).tolist()
            texts = [model.decode(ids[a:b]) if b > a else "" for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Number and digest of every text's ids, and digest of the text decoded from them."""
    back = decoded(encoded(docs, model_file), model_file)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
