"""Hashes all words of many texts at once, in numpy.

Texts are taken as the UTF-8 bytes of an Arrow string column. A word's hash is the sum over
its bytes of a random number per byte value times a random odd number per position, so one
pass over the bytes serves all words. ASCII capitals count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20_240_229)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE = np.where(_BLANK, np.uint64(0), _rng.integers(1, 2**64, 256, np.uint64)[_LOWER])
_PLACE = _rng.integers(0, 2**64, 4096, np.uint64) | np.uint64(1)

#: Bytes hashed in one go; about thirty times as many are in use meanwhile.
CHUNK = 300_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of consecutive texts, some texts at a time.

    Yields the number of the first text, the bounds of each text in the list of words (one
    more than there are texts), the words' hashes, and their first two bytes, small letters,
    as one number. Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK, "right")) - 1)
        part, own = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        solid = ~_BLANK[part]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        inner = own[(own > 0) & (own < len(part))]
        opens[inner] = solid[inner]  # a word never goes on into the next text
        starts = np.flatnonzero(opens)
        if len(starts):
            lengths = np.diff(starts, append=len(part))
            place = np.arange(starts[0], len(part), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
            factor = _PLACE[place & 4095]
            if lengths.max() > len(_PLACE):  # later stretches of a long word get other factors, odd as well
                factor ^= mix((place >> 12).astype(np.uint64)) << np.uint64(1)
            sums = np.add.reduceat(_BYTE[part[starts[0] :]] * factor, starts - starts[0])
            second = np.append(part, 32)[starts + 1]
            ends_there = np.isin(starts + 1, inner) | _BLANK[second]
            lead = _LOWER[part[starts]].astype(np.int64) * 256 + np.where(ends_there, 0, _LOWER[second])
        else:
            sums, lead = np.empty(0, np.uint64), np.empty(0, np.int64)
        yield first, np.searchsorted(starts, own), mix(sums), lead
        first = last
