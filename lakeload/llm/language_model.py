"""Scores texts with a log-bilinear language model trained on the corpus.

Word counts and the counts of adjacent word classes are gathered over all training
documents. The classes are the end of a text, the most frequent words, one class each, and
groups of the other words by their first letters. The model predicts the class of the next
word from the one before: the score is the product of two learnt vectors plus a bias,
trained with noise-contrastive estimation against draws from the class frequencies. Since
the class counts are complete, the expectation over data and noise is taken exactly, in
batched matrix products, and the same products give normalised probabilities. Inside a
group, words have their smoothed relative frequency, with room for one unseen word.

Frequent words are scored where the text is read. The others are sent to their counts by a
join, so the vocabulary may outgrow any one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.hashing import mix, word_hashes
from lakeload.llm.tables import saved

END = 0  # id of the end token; word ids hold the word's first bytes and are never 0
SINGLE, GROUPS = 255, 256
CLASSES = 1 + SINGLE + GROUPS


def _ids(hashes: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Word ids: the hash, its last 16 bits given over to the word's first two bytes."""
    return ((hashes & ~np.uint64(0xFFFF)) | lead.astype(np.uint64)).view(np.int64)


def _group(ids: np.ndarray) -> np.ndarray:
    """Class of the words without one of their own."""
    return 1 + SINGLE + (((ids & 0xFFFF) * 40503 >> 8) & (GROUPS - 1))


def _lookup(sorted_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each id in a sorted list, and whether it is there at all."""
    if not len(sorted_ids):
        return np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    at = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return at, sorted_ids[at] == ids


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return [unique], [np.bincount(place, np.concatenate(counts)).astype(np.int64)]


def with_split(docs: DataFrame) -> DataFrame:
    """Adds ``held_out``: a fifth of the documents, by the CRC-32 of the id as text."""
    rest = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return docs.withColumn("held_out", rest == 1)


def word_counts(docs: DataFrame, most: int = 1_500_000) -> DataFrame:
    """``word`` id and its count ``n`` over whole texts, the end of each text included.

    Tasks count what they read before anything is shuffled, in memory for ``most`` words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.array([END])], [np.array([0])]
        for batch in batches:
            counts[0] = counts[0] + (keys[0] == END) * batch.num_rows
            for _, _, hashes, lead in word_hashes(batch.column(0)):
                found, n = np.unique(_ids(hashes, lead), return_counts=True)
                keys.append(found)
                counts.append(n)
                if sum(map(len, keys[1:])) > most:
                    keys, counts = _merged(keys, counts)
                    if len(keys[0]) > most:
                        yield from _batches(keys[0], counts[0])
                        keys, counts = [np.array([END])], [np.array([0])]
        keys, counts = _merged(keys, counts)
        yield from _batches(keys[0], counts[0])

    def _batches(words: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(words), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(words[i : i + 100_000]), pa.array(n[i : i + 100_000])], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class LanguageModel:
    """What scoring needs; its size doesn't depend on the corpus beyond fixed limits."""

    single: np.ndarray  # sorted ids of the words with a class of their own
    frequent: np.ndarray  # sorted ids of the words scored on the spot
    frequent_n: np.ndarray
    log_next: np.ndarray  # log10 P(class | class before)
    group_room: np.ndarray  # log10 of the smoothed size of each class, 0 for single words
    tokens: int
    distinct: int

    def classes(self, ids: np.ndarray) -> np.ndarray:
        at, own = _lookup(self.single, ids)
        return np.where(own, at + 1, _group(ids))


def _sequence(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classes with the end token (class 0) put after each text."""
    return np.insert(classes, bounds[1:], 0)


def _pair_counts(docs: DataFrame, single: np.ndarray) -> np.ndarray:
    """How often each class follows each other one; texts start after an end."""
    model = LanguageModel(single, single, single, single, single, 0, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            for _, bounds, hashes, lead in word_hashes(batch.column(0)):
                after = _sequence(model.classes(_ids(hashes, lead)), bounds)
                before = np.concatenate([[0], after[:-1]])
                total += np.bincount(before * CLASSES + after, minlength=CLASSES**2)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    sums = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()  # at most CLASSES squared
    out = np.zeros(CLASSES**2)
    out[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return out.reshape(CLASSES, CLASSES)


def fit_log_bilinear(pairs: np.ndarray, width: int = 32, noise: float = 10.0, steps: int = 300, seed: int = 0) -> np.ndarray:
    """log10 P(next class | class before), from noise-contrastive estimation on pair counts."""
    rng, size = np.random.default_rng(seed), len(pairs)
    total = max(pairs.sum(), 1.0)
    seen, context = pairs / total, pairs.sum(1, keepdims=True) / total
    drawn = (pairs.sum(0) + 0.5) / (total + 0.5 * size)
    p = {
        "before": rng.standard_normal((size, width)) * 0.1,
        "after": rng.standard_normal((size, width)) * 0.1,
        "bias": np.log(drawn),
    }
    seen, context, drawn, noise = (np.asarray(v, np.float32) for v in (seen, context, drawn, noise))
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        score = p["before"] @ p["after"].T + p["bias"]
        real = 1 / (1 + np.exp(np.log(noise * drawn) - score))
        d = size * (noise * context * drawn * real - seen * (1 - real))
        grads = {"before": d @ p["after"], "after": d.T @ p["before"], "bias": d.sum(0)}
        rate = 0.05 * (1 - 0.95 * step / steps)
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    score = p["before"] @ p["after"].T + p["bias"]
    score -= score.max(1, keepdims=True)
    return (score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)


def commonest(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest words and their counts, commonest first. They are all words above some count,
    the lowest for which there are ``most`` of them or fewer, so no task sends more than its share."""
    words = counts.where(F.col("word") != END)
    tally = words.groupBy("n").count().orderBy(F.desc("n")).toPandas()  # one row per different count
    enough = tally["n"][tally["count"].cumsum() <= most]
    if enough.empty:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    top = words.where(F.col("n") >= int(enough.min())).toArrow()
    word, n = (top[c].to_numpy() for c in ("word", "n"))
    order = np.lexsort((word, -n))
    return word[order], n[order]


def train(docs: DataFrame, counts: DataFrame, frequent: int = 300_000) -> LanguageModel:
    """The model of the training documents ``docs``, whose ``counts`` are :func:`word_counts`.

    At most the ``frequent`` commonest words, the class counts and one row per group of words
    come to the driver.
    """
    group = 1 + SINGLE + F.shiftright(F.col("word").bitwiseAND(0xFFFF) * 40503, 8).bitwiseAND(GROUPS - 1)
    sizes = counts.groupBy(F.when(F.col("word") == END, 0).otherwise(group).alias("class"))
    sizes = sizes.agg(F.sum("n").alias("n"), F.count("n").alias("distinct")).toPandas()
    words, n = commonest(counts, frequent)
    in_class, types = np.zeros(CLASSES), np.zeros(CLASSES)
    in_class[sizes["class"].to_numpy(np.int64)], types[sizes["class"].to_numpy(np.int64)] = sizes["n"], sizes["distinct"]
    tokens, distinct = int(in_class.sum()), int(types.sum())
    np.subtract.at(in_class, _group(words[:SINGLE]), n[:SINGLE])
    np.subtract.at(types, _group(words[:SINGLE]), 1)
    room = np.log10(in_class + 0.5 * (types + 1))
    room[: 1 + SINGLE] = 0
    single, order = np.sort(words[:SINGLE]), np.argsort(words)
    log_next = fit_log_bilinear(_pair_counts(docs, single)).astype(np.float32)
    return LanguageModel(single, words[order], n[order], log_next, room, tokens, distinct)


PARTS = (
    "row long, word long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
)


def score(docs: DataFrame, counts: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document with ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (the model), both log10 probabilities of the whole text.

    A null or empty text is just its end. Repeated rows are scored each.
    """
    end_n = counts.where(F.col("word") == END).first()
    end_n = end_n["n"] if end_n else 0
    whole = np.log10(model.tokens + 0.5 * (model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PARTS.split(", ")]
        add = lambda values, bounds: np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[bounds])
        for batch in batches:
            rows, docs_, held = (batch.column(k) for k in range(3))
            row_ids = rows.to_numpy()
            for first, bounds, hashes, lead in word_hashes(batch.column(3)):
                ids, here = _ids(hashes, lead), slice(first, first + len(bounds) - 1)
                own = model.classes(ids)
                at, common = _lookup(model.frequent, ids)
                local = np.zeros(len(ids))
                if len(model.frequent):
                    local = np.where(common, np.log10(model.frequent_n[at] + 0.5), 0.0)
                after = _sequence(own, bounds)
                steps = model.log_next[np.concatenate([[0], after[:-1]]), after]
                ends = np.arange(len(bounds) - 1)
                classes = add(steps, np.concatenate([[0], bounds[1:] + ends + 1]))
                n = np.diff(bounds)
                base = add(local, bounds) + np.log10(end_n + 0.5) - (n + 1) * whole
                grouped = own > SINGLE
                text = classes + add(np.where(grouped, local - model.group_room[own], 0.0), bounds)
                known = add(common, bounds).astype(np.int64) + (end_n > 0)
                some = row_ids[here]
                # Keys of their own, so that these rows spread over the join.
                keys = mix(some.astype(np.uint64) + np.uint64(1)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows[here], pa.array(keys), docs_[here], held[here], pa.array(n + 1), pa.array(known), pa.array(base), pa.array(text)],
                    names,
                )
                rare = np.flatnonzero(~common)
                empty = [pa.nulls(len(rare), t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                owner = np.repeat(some, n)[rare]
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(ids[rare]), *empty], names)

    numbered = with_split(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text"
    )
    parts = numbered.mapInArrow(run, PARTS)
    least = int(model.frequent_n.min()) if len(model.frequent_n) else 0
    rarer = counts.where((F.col("n") <= least) & (F.col("word") != END))
    joined = parts.join(rarer, "word", "left")
    seen = F.when(F.col("n_tokens").isNull(), F.coalesce("n", F.lit(0)))  # of a rare word
    rare = F.coalesce(F.sum(F.log10(seen + F.lit(0.5))), F.lit(0.0))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count(F.when(seen > 0, 1))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.sum("base_score") + rare).alias("base_score"),
        (F.sum("score") + rare).alias("score"),
    ).drop("row")


def scored_documents(docs: DataFrame) -> DataFrame:
    """Trains on the documents that aren't held out and scores them all."""
    training = with_split(docs.select("doc_id", "text")).where(~F.col("held_out"))
    counts = saved(word_counts(training), "word-counts")
    return score(docs, counts, train(training, counts))
