"""Words of many texts at once: numpy over the UTF-8 buffer of an Arrow string column.

A batch is worked through in slices of about 128 KB of text (at least one text), so memory
follows the slice, not the batch, and a slice's arrays fit the processor's cache.  A word is a run of bytes of a given class;
words never cross texts.  Letters A-Z can be lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 17
BATCH_BYTES = 8 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_BLANKS = [0x20, *range(0x09, 0x0E)]
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[_BLANKS] = False

LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[0x30:0x3A] = LETTER_OR_DIGIT[0x61:0x7B] = LETTER_OR_DIGIT[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, 5 modulo 8: its powers repeat as late as possible
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(2018).integers(1, 1 << 63, 256).astype(np.uint64)


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """doc_id (long) and text (string) of ``docs``, without a projection where they are so already.

    Spark and Python each hold a whole batch of texts, for every task at work, so the session's limit on
    the bytes of a batch is lowered to BATCH_BYTES if it is higher.
    """
    conf = docs.sparkSession.conf
    if int(conf.get(_BATCH_LIMIT).rstrip("b")) > BATCH_BYTES:
        conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    kinds = {"doc_id": "bigint", "text": "string"}
    have = dict(docs.select(*kinds).dtypes)
    return docs.select(*[c if have[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in kinds.items()])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer slices arrive."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash H with H[i] covering data[:i]; see ``span_hashes``."""
    up, _ = _Powers.to(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of data[start:end] for arrays of positions, equal for equal bytes."""
    _, down = _Powers.to(len(prefix))
    length = (end - start).astype(np.uint64)
    return mix((prefix[end] - prefix[start]) * down[start] + length)


def rolling_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes; its upper half is good enough to choose by."""
    _, down = _Powers.to(len(prefix))
    return (prefix[size:] - prefix[:-size]) * down[: len(prefix) - size] * np.uint64(0x94D049BB133111EB)


@dataclass
class Texts:
    """A slice of texts: ``data`` holds their bytes, text i is data[bounds[i]:bounds[i+1]]."""

    first: int  # row number of the slice's first text in its batch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """All words of a slice in text order; words of text i are at offsets[i]:offsets[i+1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``slice_bytes``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + slice_bytes, side="right")) - 1)
        hi = min(hi, len(column))
        yield Texts(lo, raw[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
        lo = hi


def split_words(texts: Texts, kind: np.ndarray = NOT_BLANK, lower: bool = True) -> Words:
    """Find and hash every word of the slice; ``kind`` marks the bytes that words consist of."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[texts.bounds] = False
    start = np.flatnonzero(inside[:-1] & ~before[:-1])
    after = inside.copy()
    after[texts.bounds] = False
    end = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    hashes = span_hashes(prefix_hashes(data), start, end)
    return Words(data, start, end, np.searchsorted(start, texts.bounds), hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the whole sequence when it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_BASE) + words[k : k + n])
    return total
