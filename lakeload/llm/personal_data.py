"""Finds and masks personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A character-level tagger, trained from labelled spans,
adds the forms that they miss, such as phone numbers without a country code. It reads
overlapping windows; each character's tag comes from the window in whose middle it lies, and
spans are read off the tags of the whole text, across windows.

Every span holds a digit or an at sign, so stretches without either are never tagged and
texts without either never leave the JVM.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits never finds more, so the lookbehind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return sum(back[::2] + [d * 2 - 9 * (d > 4) for d in back[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, at sign and domain, found from the at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# --- Training ---------------------------------------------------------------------------

WINDOW, CORE = 64, 32
_SIDE = (WINDOW - CORE) // 2


def _drawn(rng: np.random.Generator, kind: int) -> str:
    """An invented value of a kind, in one of its usual or less usual forms."""
    d = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    w = lambda: "".join(rng.choice(letters, rng.integers(2, 9)))
    letters = list("abcdefghijklmnopqrstuvwxyz" + "äéñöøü" * int(rng.random() < 0.3))
    if kind == 0:
        return f"{w()}{rng.choice(['', '.', '_'])}{rng.choice([w(), d(2), w() + d(2)])}@{w()}{rng.choice(['', '-', d(1)])}{w()}.{rng.choice(['com', 'org', 'net', 'de'])}"
    if kind == 1:
        return ".".join(map(str, rng.integers(0, 256, 4)))
    if kind == 2:
        body = d(15)
        whole = next(body + str(c) for c in range(10) if _luhn(body + str(c)))
        return rng.choice(["", " ", "-", "."]).join([whole[:4], whole[4:8], whole[8:12], whole[12:]])
    forms = (
        f"+{rng.integers(1, 99)} ({d(3)}) {d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}",
        f"{d(3)}.{d(3)}.{d(4)}", f"+{rng.integers(1, 99)} {d(3)} {d(7)}", f"0{d(3)} {d(3)} {d(4)}",
        f"0{d(3)} {d(7)}", f"0{d(2)} {d(8)}", f"(0{d(2)}) {d(7)}", f"(0{d(3)}) {d(6)}", f"{rng.integers(6, 10)}{d(4)} {d(5)}",
        *[f"{rng.integers(2, 10)}{d(9)}"] * 4, f"0{d(10)}",
    )
    return str(rng.choice(forms))


def _decoy(rng: np.random.Generator) -> str:
    """Invented text with digits that is not personal data."""
    d = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    hexed = "".join(rng.choice(list("0123456789abcdef"), rng.integers(8, 40)))
    key = "".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), rng.integers(8, 24)))
    year = f"{rng.integers(1900, 2100)}"
    return str(rng.choice([
        hexed, key, year, f"{year}-{d(2)}-{d(2)}", f"{d(2)}:{d(2)}:{d(2)}", f"{d(1)}.{d(1)}", f"v{d(1)}.{d(2)}.{d(1)}",
        d(int(rng.integers(1, 9))), f"1{d(9)}", d(int(rng.integers(12, 16))), f"${d(3)},{d(3)}.{d(2)}", f"{year}-{year}", f"{d(3)},{d(3)},{d(3)}", f"{d(2)} {d(3)}",
    ]))


def _unclear(text: str, spans: list[Span]) -> bool:
    """Whether a number outside the spans may be a phone number in a form without a pattern."""
    return any(
        9 <= len(_digits(m[0])) <= 15 and all(m.end() <= a or m.start() >= b for a, _, b in spans)
        for m in re.finditer(r"[0-9][0-9\x20().-]{7,}[0-9]", text)
    )


def labelled_windows(texts: list[str], count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of characters with a tag for each: 0 outside, then begin and inside per kind.

    The surroundings are taken from ``texts``. Half of the windows keep what is there, with
    the pattern spans as labels, unless these leave a number unclear; in the others an invented
    value or a decoy is put in.
    """
    rng = np.random.default_rng(seed)
    plain = [t for t in texts if t] or ["a "]
    marked = [(t, m.start()) for t in plain for m in re.finditer(r"(?<![0-9@])[0-9@]", t)]
    x = np.full((count, WINDOW), 129, np.uint8)
    y = np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        spans = None
        if marked and rng.random() < 0.4:
            text, at = marked[rng.integers(len(marked))]
            low = max(0, at - int(rng.integers(0, WINDOW)))
            around = text[max(0, low - 100) : low + WINDOW + 100]
            spans, low = pattern_spans(around), min(low, 100)
        if spans is None or _unclear(around, spans):
            text = plain[rng.integers(len(plain))]
            cut = int(rng.integers(0, len(text)))
            kind = min(int(rng.integers(-3, len(KINDS) + 1)), len(KINDS) - 1)  # phone numbers, with most forms, twice
            value = _drawn(rng, kind) if kind >= 0 else _decoy(rng)
            before = re.sub("[0-9@]", "", text[max(0, cut - WINDOW) : cut]) + str(rng.choice([" ", " ", "\n", "(", ": "]))
            after = str(rng.choice([" ", " ", ". ", "\n", ", ", ")"])) + re.sub("[0-9@]", "", text[cut : cut + WINDOW])
            around = before + value + after
            spans = [(len(before), kind, len(before) + len(value))] if kind >= 0 else []
            low = max(0, len(before) - int(rng.integers(0, WINDOW)))
        symbols = encode(around)[low : low + WINDOW]
        x[row, : len(symbols)] = symbols
        for a, kind, b in spans:
            y[row, max(0, a - low) : max(0, b - low)] = 2 * kind + 2
            if 0 <= a - low < WINDOW:
                y[row, a - low] = 2 * kind + 1
    return x, y


def train_tagger(docs: DataFrame, sample: int = 300, windows: int = 12_000, steps: int = 900) -> Tagger:
    """Trains on the driver, in less than a minute, from at most twice ``sample`` documents: those
    with the smallest id hashes, of all and of those with digits or at signs."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    some = docs.where(F.col("text") != "").select("doc_id", "text")
    chosen = [some.orderBy(*order).limit(sample), some.where(_may_hold("text")).orderBy(*order).limit(sample)]
    x, y = labelled_windows([r["text"] for part in chosen for r in part.collect()], windows)
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(x, y, steps)
    return tagger


# --- Use --------------------------------------------------------------------------------

_PLAUSIBLE = (
    (r"[^\s@]+@[^\s@]+\.[^\s@]+", 0, 999),
    (r"[0-9]{1,3}(\.[0-9]{1,3}){3}", 4, 12),
    (r"[0-9]{4}([\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}", 13, 19),
    (r"(?s:.*)", 9, 15),  # phone numbers have too many forms
)


def _plausible(kind: int, value: str) -> bool:
    shape, least, most = _PLAUSIBLE[kind]
    digits = _digits(value)
    return bool(re.fullmatch(shape, value)) and least <= len(digits) <= most and (kind != 2 or _luhn(digits))


def _completed(text: str, span: Span) -> Span:
    """The span with the rest of a word or number that it begins or ends inside of, and
    without signs at its end."""
    a, kind, b = span
    while b > a + 1 and not text[b - 1].isalnum():
        b -= 1
    same = str.isalnum if kind == 0 else str.isdecimal
    least, most = max(0, a - WINDOW), min(len(text), b + WINDOW)
    while a > least and same(text[a]) and same(text[a - 1]):
        a -= 1
    while b < most and same(text[b - 1]) and same(text[b]):
        b += 1
    return a, kind, b


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans by the tagger for each text, windows of all texts tagged together."""
    where, rows, coded = [], [], [encode(t) for t in texts]
    for k, symbols in enumerate(coded):
        hits = np.flatnonzero(((symbols >= 48) & (symbols <= 57)) | (symbols == 64)) // CORE
        cores = np.unique(np.concatenate([hits - 1, hits, hits + 1]))
        cores = cores[(cores >= 0) & (cores * CORE < len(symbols))]
        padded = np.pad(symbols, (_SIDE, WINDOW), constant_values=129)
        rows.append(padded[cores[:, None] * CORE + np.arange(WINDOW)])
        where.append(cores)
    x = np.concatenate(rows) if rows else np.empty((0, WINDOW), np.uint8)
    parts = [tagger.tag(x[i : i + 1024])[:, _SIDE : _SIDE + CORE] for i in range(0, len(x), 1024)]
    tags, at, out = np.concatenate(parts) if parts else np.empty((0, CORE), np.int64), 0, []
    for text, symbols, cores in zip(texts, coded, where):
        own = np.zeros((len(symbols) // CORE + 1) * CORE, np.int64)
        own.reshape(-1, CORE)[cores] = tags[at : at + len(cores)]
        at += len(cores)
        own = own[: len(symbols)]
        kind = (own + 1) // 2
        edge = np.flatnonzero((np.diff(kind, prepend=0, append=0) != 0) | (np.append(own, 0) % 2 == 1))
        spans = {_completed(text, (int(a), int(kind[a]) - 1, int(b))) for a, b in zip(edge[:-1], edge[1:]) if kind[a]}
        out.append([s for s in sorted(spans) if _plausible(s[1], text[s[0] : s[2]])])
    return out


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and all spans: those and what the tagger adds, which
    is whatever lies beside them or is longer than the ones it overlaps."""
    out = []
    for text, more in zip(texts, _tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [s for s in more if all(s[2] <= b[0] or s[0] >= b[2] or s[2] - s[0] > b[2] - b[0] for b in base)]
        out.append((base, sorted(base + added)))
    return out


def _may_hold(text: str) -> Column:
    return F.col(text).rlike("[0-9@]")


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """One row per document: counts and digest of the pattern spans, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start and kind,
    joined by commas; ``base_sha256`` is the SHA-256 of the same list of pattern spans only.
    Null and empty texts have none. Repeated rows each give a row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            held = [k for k, t in enumerate(batch["text"]) if t]
            rows = [(0, 0, 0, 0, nothing, "")] * len(batch)
            for k, (base, spans) in zip(held, find_spans([batch["text"].iloc[k] for k in held], tagger)):
                counts = [sum(s[1] == kind for s in base) for kind in range(len(KINDS))]
                rows[k] = (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")][1:])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    text = F.when(_may_hold("text"), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInPandas(run, FOUND)


def masked(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``<EMAIL>``, and
    ``n_chars`` (where there is one) brought in line. Null texts stay null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text, (_, spans) in zip(texts, find_spans([t or "" for t in texts], tagger)):
            parts, end = [], 0
            for start, kind, stop in spans:
                if start >= end:
                    parts += [text[end:start], f"<{KINDS[kind].upper()}>"]
                end = max(end, stop)
            out.append("".join(parts) + text[end:] if text else None)
        return pd.Series(out, dtype=object)

    held = F.when(_may_hold("text"), F.col("text"))  # null elsewhere, and null out again
    found = docs.withColumn("text", F.coalesce(mask(held), F.col("text")))
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found
