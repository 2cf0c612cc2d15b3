"""Words of texts, taken from their UTF-8 bytes.

Every byte of a non-ASCII character is 0x80 or more, so splitting bytes at ASCII separators
gives exactly the words that splitting the characters would give, at C speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries a worker keeps in one of its tables of known words before it forgets half.
MEMO_ENTRIES = 300_000

# A-Z become a-z, digits, a-z and all non-ASCII bytes stay, everything else separates.
_ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def blank_words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return text.split()


def values(column: pa.Array, rows: int = 200) -> Iterator:
    """The values of an Arrow column, few of them as Python objects at a time."""
    for start in range(0, len(column), rows):
        yield from column.slice(start, rows).to_pylist()


def utf8(column: str) -> Column:
    """A text column as bytes, for Arrow functions."""
    return F.col(column).cast("string").cast("binary")


class Memo(dict):
    """Values of a function of a word, computed once per word and worker; bounded in size."""

    def __init__(self, fn):
        super().__init__()
        self.fn = fn

    def __missing__(self, word):
        if len(self) >= MEMO_ENTRIES:
            # Common words came first, so the newest half is the one to forget.
            for _ in range(MEMO_ENTRIES // 2):
                self.popitem()
        value = self.fn(word)
        if len(word) <= 64:
            self[word] = value
        return value


def signed_hash(word: bytes) -> int:
    """64-bit hash of a word as a signed integer, Spark's long."""
    h = xxhash.xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; a shorter text counts
    as one run of all its words, an empty one has none."""
    n = len(hashes)
    if not n:
        return hashes
    w = min(width, n)
    out = np.full(n - w + 1, w, np.uint64)
    for i in range(w):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n - w + 1 + i])
    return np.unique(out)
