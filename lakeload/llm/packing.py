"""Packs tokenised documents into as few fixed-length training sequences as it can.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are packed
best-fit decreasing, many partitions side by side. For each partition a lower bound from
dual feasible functions says how few sequences could hold its pieces; where the packing
reaches the bound it is optimal and final. Partitions with a gap keep their full sequences
and exchange the rest: their loosely filled sequences are dissolved, dealt out anew over
fewer partitions and packed again, until the bounds are met or nothing is gained.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import saved

CACHED_WORDS = 1_200_000


class WordIds(dict):
    """Token ids (little-endian 32-bit) of white-space separated chunks, kept as they come.

    The tokenizer splits at white space and joins nothing across it, so the ids of a text
    are those of its chunks in turn. The table starts anew when full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(chunks)
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            for chunk, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[chunk] = np.array(e.ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" not in text:  # the tokenizer lowers letters itself, after looking for its marks
            text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        try:
            return b"".join(map(self.__getitem__, chunks))
        except KeyError:
            self.learn(set(chunks))
            return b"".join(map(self.__getitem__, chunks))


_encoders: dict[str, WordIds] = {}


def _encoder(path: str) -> WordIds:
    """One per Python worker, shared by its tasks."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordIds(path)
    return _encoders[path]


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenises whole texts, each closed by ``end_id``, and cuts the long ones.

    One row per piece: doc_id, piece (from 0), start, length, the CRC-32 of its ids, and the
    ids as little-endian 32-bit numbers.
    A null or empty text is a piece of just the end token.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, step = _encoder(tokenizer_path), np.uint32(end_id).astype("<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part), part))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest bins that could hold the lengths, by the dual feasible functions that raise
    lengths over ``capacity - k`` to a whole bin and drop those under ``k``."""
    count = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    n, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    large = n[-1] - n[capacity - k]
    middle = total[capacity - k] - np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    return int(np.max(-(-(large * capacity + middle) // capacity), initial=0))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length, placed longest first into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: there is a bin with r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pack_partition(capacity: int, round_: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        lengths = items["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        gap = len(fill) > lower_bound(lengths, capacity)
        first = (round_ << 56) + (int(items["part"].iloc[0]) << 28)
        return items.assign(sequence_id=first + bins, offset=offsets, open=gap & (fill[bins] < capacity))

    return run


def pack(items: DataFrame, capacity: int = 4096, per_partition: int = 100_000, rounds: int = 4) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every item.

    ``items`` has a unique ``item`` (long) and a ``length`` from 1 to ``capacity``. Only
    these two travel; the result is item, sequence_id and offset. Partitions hold about
    ``per_partition`` items, in a packing that reruns repeat.
    """
    shape = "item long, length long, part long, sequence_id long, offset long, open boolean"
    todo, done = items.select("item", "length"), None
    left, parts = todo.count(), None
    for round_ in range(rounds):
        now = max(1, -(-left // per_partition))
        parts = now if parts is None else min(now, max(1, parts // 2))
        dealt = todo.withColumn("part", F.pmod(F.xxhash64("item", F.lit(round_)), F.lit(parts)))
        packed = saved(dealt.groupBy("part").applyInPandas(_pack_partition(capacity, round_), shape), "packed")
        last = parts == 1 or round_ == rounds - 1
        final = (packed if last else packed.where("not open")).select("item", "sequence_id", "offset")
        done = final if done is None else done.unionByName(final)
        if last:
            break
        todo = packed.where("open").select("item", "length")
        left = todo.count()
        if not left:
            break
    return done


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its token ids, its sequence and its place there.

    A sequence is the ids of its pieces, in the order of their offsets.
    """
    cut = pieces(docs, tokenizer_path, capacity, end_id).withColumn("item", F.monotonically_increasing_id())
    cut = saved(cut, "pieces")
    return cut.join(pack(cut, capacity), "item").drop("item")
