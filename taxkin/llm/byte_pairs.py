"""Byte-level BPE encoding by joining encoded halves, and decoding by the same tree.

A long text is cut in the middle, blindly; both halves are encoded on their own and then
joined.  Joining re-encodes a window around the cut, which grows until both of its ends
are *settled*: places where a letter or digit meets a following blank.  The split pattern
never matches across such a place and never looks back over it, so the tokens outside the
window are those of the whole text.  The join is associative, and its result does not
depend on where texts were cut.

Vocabularies are tiktoken rank files (one base64 token and its rank per line).
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from taxkin.llm.words import ids_and_texts

# The split pattern that the byte-level rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1 << 15
LEAF_IDS = 1 << 15

_SETTLED = re.compile(r"[^\W_](?=[ \n])")


@lru_cache(maxsize=4)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode_leaf(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    return tokenizer.encode_to_numpy(text, disallowed_special=())


def _window(text: str, cut: int) -> tuple[int, int]:
    """The smallest window around ``cut`` with settled ends, found by doubling its reach."""
    reach = 64
    while True:
        lo, hi = max(0, cut - reach), min(len(text), cut + reach)
        left = max((m.end() for m in _SETTLED.finditer(text, lo, cut)), default=0 if lo == 0 else None)
        right = next((m.end() for m in _SETTLED.finditer(text, cut, hi)), len(text) if hi == len(text) else None)
        if left is not None and right is not None:
            return left, right
        reach *= 2


def _tokens_within(ids: np.ndarray, sizes: np.ndarray, n_bytes: int) -> int:
    """How many tokens at the start of ``ids`` make up exactly ``n_bytes``."""
    return int(np.searchsorted(np.cumsum(sizes[ids]), n_bytes, side="left")) + 1 if n_bytes else 0


def encode(tokenizer: tiktoken.Encoding, sizes: np.ndarray, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of ``text``; ``sizes`` holds the byte length of every token."""
    if len(text) <= leaf_chars:
        return _encode_leaf(tokenizer, text)
    cut = len(text) // 2
    left = encode(tokenizer, sizes, text[:cut], leaf_chars)
    right = encode(tokenizer, sizes, text[cut:], leaf_chars)
    lo, hi = _window(text, cut)
    redone_left = _tokens_within(left[::-1], sizes, len(text[lo:cut].encode()))
    redone_right = _tokens_within(right, sizes, len(text[cut:hi].encode()))
    return np.concatenate(
        [left[: len(left) - redone_left], _encode_leaf(tokenizer, text[lo:hi]), right[redone_right:]]
    )


def decode(tokenizer: tiktoken.Encoding, ids: np.ndarray, leaf_ids: int = LEAF_IDS) -> bytes:
    """Bytes of ``ids``: those of its halves, one after the other."""
    if len(ids) <= leaf_ids:
        return tokenizer.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(tokenizer, ids[:half], leaf_ids) + decode(tokenizer, ids[half:], leaf_ids)


@lru_cache(maxsize=4)
def token_sizes(rank_file: bytes) -> np.ndarray:
    tokenizer = encoding(rank_file)
    sizes = np.zeros(tokenizer.max_token_value + 1, dtype=np.int64)
    for token in tokenizer.token_byte_values():
        sizes[tokenizer.encode_single_token(token)] = len(token)
    return sizes


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, token_ids) of every whole text; other columns are ignored.

    Null and empty texts have no tokens.  Repeated rows are encoded each for itself, and
    rows keep a null doc_id.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sizes = encoding(rank_file), token_sizes(rank_file)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                ids = [encode(tokenizer, sizes, t.as_py() or "").astype(np.int32) for t in part.column("text")]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column("doc_id"), tokens], names=["doc_id", "token_ids"])

    docs = ids_and_texts(docs)
    return docs.mapInArrow(run, "doc_id long, token_ids array<int>")


def decoded_bytes(rank_file: bytes):
    """Arrow UDF: the bytes that a column of token ids stands for; null ids are no tokens."""

    def run(token_ids: pa.Array) -> pa.Array:
        tokenizer = encoding(rank_file)
        return pa.array([decode(tokenizer, ids) for ids in _each(token_ids)], pa.binary())

    return F.arrow_udf(run, "binary")


@F.arrow_udf(BinaryType())
def packed_ids(token_ids: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers, the usual training-shard format."""
    return pa.array([ids.astype("<u4").tobytes() for ids in _each(token_ids)], pa.binary())


def _each(token_ids: pa.Array) -> Iterator[np.ndarray]:
    for ids in token_ids:
        yield ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, dtype=np.int32)
