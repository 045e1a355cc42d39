"""Document quality rules: counts per document and a hashed n-gram likelihood ratio.

The verdict compares two multinomials over hashed n-grams: one of trusted documents (the
target), one of the whole corpus. A document's score is the sum over its n-grams of
``log(p_target / p_corpus)``, divided by the number of its n-grams, so that long and short
texts are judged alike. Documents under a fixed threshold are rejected; nothing is drawn
at random, so reruns agree.

The n-grams are the words, as they are written, and the pairs of adjacent words. Words carry
the language, stray symbols, shouting and table bars; pairs carry the order, so that ordinary
words in a meaningless order don't pass for prose.

Everything is DataFrame expressions. The n-gram tables have a fixed number of buckets, so
the corpus pass shuffles no more than that many rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import BLANKS, WORD, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _bucket(word: Column, following: Column, buckets: int) -> tuple[Column, Column]:
    """Buckets (from 0) of a word and of the pair that it begins, from the hashes of the word and
    of the one that follows it. The last word of a text begins no pair; that bucket is null."""
    place = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    return place(word), F.when(following.isNotNull(), place(F.xxhash64(word, following)))


def trusted_sample(labels: DataFrame, limit: int = 20_000) -> DataFrame:
    """Ids of at most ``limit`` trusted documents (quality 1, not toxic), those with the
    smallest id hashes. The bound is what makes it safe to broadcast them."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def gram_weights(
    docs: DataFrame, trusted: DataFrame, buckets: int = 16_384, smoothing: float = 0.5
) -> list[float]:
    """The log-likelihood ratio of every bucket: ``buckets`` numbers, whatever the input.

    The corpus side counts every n-gram of every document. ``trusted`` must be small
    enough to broadcast (see :func:`trusted_sample`). Without any trusted text all
    weights are 0.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id").withColumn("_trusted", F.lit(1))), "doc_id", "left"
    )
    hashed = flagged.select("_trusted", _word_hashes(F.col("text")).alias("_h"))
    following = F.slice("_h", F.lit(2), F.size("_h"))
    counts = (
        hashed.select("_trusted", F.inline(F.arrays_zip(F.col("_h").alias("a"), following.alias("b"))).alias("_a", "_b"))
        .select("_trusted", F.explode(F.array(*_bucket(F.col("_a"), F.col("_b"), buckets))).alias("_bucket"))
        .where("_bucket is not null")
        .groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_all"), F.count("_trusted").alias("_good"))
    )
    spark = docs.sparkSession
    table = spark.range(buckets).join(counts, F.col("id") == F.col("_bucket"), "left").na.fill(0, ["_all", "_good"])
    whole = table.agg(
        F.sort_array(F.collect_list(F.struct("id", "_all", "_good"))).alias("t"),
        F.sum("_all").alias("n_all"),
        F.sum("_good").alias("n_trusted"),
    )
    room = smoothing * buckets
    ratio = F.transform(
        "t",
        lambda b: F.when(
            F.col("n_trusted") > 0,
            F.log((b["_good"] + smoothing) / (F.col("n_trusted") + room))
            - F.log((b["_all"] + smoothing) / (F.col("n_all") + room)),
        ).otherwise(F.lit(0.0)),
    )
    return whole.select(ratio.alias("weights")).first()["weights"]


def quality_rules(
    docs: DataFrame,
    weights: list[float],
    threshold: float = -1.0,
) -> DataFrame:
    """Adds the rule columns and the verdict to every document.

    ``weights`` comes from :func:`gram_weights`.
    Columns added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words inside five-word windows that occur twice or more),
    ``base_failed`` (under 10 words, or over a fifth of the words repeated),
    ``llr`` (null without words) and ``kept``.

    A null or blank text has counts of 0 and fails. Columns of the same names that
    ``docs`` already has are replaced; all others stay. Repeated rows are judged alike.
    """
    # One text literal that the optimizer folds into a constant array.
    weight = F.split(F.lit(" ".join(f"{w:.4f}" for w in weights)), " ").cast("array<double>")
    one, two = (lambda w, i, k=k: F.get(weight, _bucket(w, F.get("_hashes", i + 1), len(weights))[k]) for k in (0, 1))
    scores = F.transform("_hashes", lambda w, i: one(w, i) + F.coalesce(two(w, i), F.lit(0.0)))
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    d = docs.withColumns(
        {
            "_words": words(F.col("text")),
            "_lines": lines,
            "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        }
    )
    d = d.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    d = d.withColumn("llr", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)))
    d = _repeat_words(d)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # A filter on the verdict would be pushed down to the scan with all the expressions behind
    # it written out in it, many times over. It stays above a column that has a row number.
    here = F.monotonically_increasing_id() >= 0
    return d.withColumn("base_failed", failed).withColumn(
        "kept", here & ~F.col("base_failed") & F.coalesce(F.col("llr") >= threshold, F.lit(False))
    )


def _repeat_words(d: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``_hashes``, the word hashes of each text.

    Only texts that hold a window twice go on to sort windows with their positions and to
    count the words that repeated windows cover.
    """
    last = F.size("_hashes") - WINDOW + 1
    window = F.transform(
        F.slice("_hashes", 1, F.greatest(last, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]),
    )
    d = d.withColumn("_windows", window).drop("_hashes")
    d = d.withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumn("_placed", F.when(F.col("_repeats"), placed)).drop("_windows", "_repeats")
    same = lambda w, i, k: F.coalesce(w["h"] == F.get("_placed", i + k)["h"], F.lit(False))
    found = F.filter("_placed", lambda w, i: same(w, i, 1) | ((i > 0) & same(w, i, -1)))
    d = d.withColumn("_starts", F.sort_array(F.transform(found, lambda w: w["i"]))).drop("_placed")
    covered = F.transform(
        "_starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - p, F.lit(WINDOW)))
    )
    n = F.aggregate(covered, F.lit(0), lambda acc, x: acc + x)
    return d.withColumn("n_repeat_words", F.coalesce(n, F.lit(0)).cast("long")).drop("_starts")
