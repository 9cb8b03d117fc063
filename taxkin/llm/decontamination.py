"""Benchmark passages in training documents, by SimHash windows and exact verification.

Every benchmark item gives two fingerprints, of its first and of its last words; every
position of a document gives fingerprints of windows of the same sizes.  Fingerprints are
cut into four blocks.  Two of them within the search radius agree in some block up to one
bit, so a table of each block's values with one bit changed finds all of them.  What is
found is then compared with the whole item on five-word shingles.

Window sizes grow in steps of 30 % and lie at 60 to 80 % of the item, so a passage cut short
at one end still holds one of the two windows whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.llm.words import LETTER_OR_DIGIT, Words, ids_and_texts, shingle_hashes, split_words, text_slices
from taxkin.session import checkpoint_root

SHINGLE_WORDS = 5
BLOCKS = 4
RADIUS = 2 * BLOCKS - 1  # some block then differs in one bit at most
ITEMS_AT_ONCE = 10_000

_SIZES = sorted({round(4 * 1.3**k) for k in range(40)})
_BIT = np.uint16(1) << np.arange(16, dtype=np.uint16)


def window_fingerprints(counts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` words; ``counts`` are the running sums of their bits."""
    out = np.zeros((counts.shape[1] - size, 8), dtype=np.uint8)
    for byte in range(8):
        packed = np.zeros(len(out), dtype=np.uint8)
        for bit, sums in enumerate(counts[8 * byte : 8 * byte + 8]):
            # differences are right even where the running sums wrap
            packed |= (sums[size:] - sums[:-size] > 0).view(np.uint8) << np.uint8(bit)
        out[:, byte] = packed
    return out.view(np.uint64).ravel()


def running_bits(hashes: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 over the word hashes, one row for each of their 64 bits."""
    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    bits = np.unpackbits(hash_bytes, axis=0, bitorder="little").view(np.int8)
    counts = np.zeros((64, len(hashes) + 1), dtype=np.int16)
    np.cumsum(bits * 2 - 1, axis=1, dtype=np.int16, out=counts[:, 1:])
    return counts


@dataclass
class SizeIndex:
    """Fingerprints of one window size: (fingerprint, item, offset of the window in the item)."""

    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    near: np.ndarray  # near[b, v]: v is within one bit of some fingerprint's block b

    @classmethod
    def build(cls, entries: list[tuple[int, int, int]]) -> "SizeIndex":
        found, item, offset = zip(*entries)
        prints, item, offset = np.array(found, np.uint64), np.array(item), np.array(offset)
        near = np.zeros((BLOCKS, 1 << 16), dtype=bool)
        for b, values in enumerate(prints.view(np.uint16).reshape(-1, BLOCKS).T):
            near[b, values] = True
            near[b, (values[:, None] ^ _BIT).ravel()] = True
        return cls(prints, item, offset, near)

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``prints``, entry) of every pair within the radius."""
        blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
        hit = self.near[0][blocks[:, 0]]
        for b in range(1, BLOCKS):
            hit |= self.near[b][blocks[:, b]]
        at = np.flatnonzero(hit)
        found = [(np.zeros(0, np.int64),) * 2]
        for lo in range(0, len(at), 1 << 14):
            some = at[lo : lo + (1 << 14)]
            i, j = np.nonzero(np.bitwise_count(prints[some][:, None] ^ self.prints) <= RADIUS)
            found.append((some[i], j))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


@dataclass
class Benchmark:
    """Items with their weighted shingles, and an index for each window size."""

    ids: list[int]
    shingles: list[dict[int, float]]
    lengths: list[int]
    sizes: dict[int, SizeIndex]

    @classmethod
    def build(cls, ids: list[int], texts: pa.Array, holders: dict[int, int]) -> "Benchmark":
        """``holders`` says how many items hold a shingle, for those that several hold."""
        kept, shingles, lengths, entries = [], [], [], defaultdict(list)
        for part in text_slices(texts):
            words = split_words(part, LETTER_OR_DIGIT)
            for i in range(len(part)):
                own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
                if len(own) < SHINGLE_WORDS:
                    continue
                size = max(s for s in _SIZES if s <= 0.8 * len(own))
                prints = window_fingerprints(running_bits(own), size)
                for offset in {0, len(own) - size}:
                    entries[size].append((int(prints[offset]), len(kept), offset))
                kept.append(ids[part.first + i])
                lengths.append(len(own))
                shingles.append({s: 1 / holders.get(s, 1) for s in shingle_hashes(own, SHINGLE_WORDS).tolist()})
        return cls(kept, shingles, lengths, {size: SizeIndex.build(e) for size, e in entries.items()})

    def similarity(self, item: int, there: list[int], least: float) -> tuple[float, int, int]:
        """Weighted Jaccard similarity of an item and the part of a text that is most like it.

        ``there`` are the shingles of the text around a candidate.  Shingles weigh less the more
        items hold them; those the item lacks weigh as much as its own do on average.  Also
        returns where that part starts and ends.  Parts below ``least`` needn't be found.
        """
        own = self.shingles[item]
        whole = sum(own.values())
        foreign = whole / len(own)
        if sum(own[s] for s in own.keys() & there) < least * whole * (1 - 1e-9):
            return 0.0, 0, 0
        # One more shared shingle never lowers the similarity, so the best part is bounded by others.
        shared = [False, *(s in own for s in there), False]
        best = (0.0, 0, 0)
        for start in range(len(there)):
            if shared[start] or not shared[start + 1]:
                continue
            met, common, either = set(), 0.0, whole
            for k in range(start, len(there)):
                s = there[k]
                if s not in met:
                    met.add(s)
                    if shared[k + 1]:
                        common += own[s]
                    else:
                        either += foreign
                        if whole < max(least, best[0]) * either * (1 - 1e-9):
                            break
                if shared[k + 1] and not shared[k + 2]:
                    best = max(best, (common / either, -start, k + SHINGLE_WORDS))
        return best[0], -best[1], best[2]

    def matches(self, words: Words, min_similarity: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item id, similarity, first word, number of words) for every text and item."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        text_of, counts = words.text_of_word(), running_bits(words.hashes)
        shingles, seen = shingle_hashes(words.hashes, SHINGLE_WORDS), set()
        for size, index in self.sizes.items():
            if len(words.hashes) < size:
                continue
            at, entry = index.search(window_fingerprints(counts, size))
            inside = text_of[at] == text_of[at + size - 1]
            for p, e in zip(at[inside].tolist(), entry[inside].tolist()):
                item, text = int(index.item[e]), int(text_of[p])
                if (p, item) in seen:
                    continue
                seen.add((p, item))
                # A copy holds the window; words added to it make it longer than the item.
                longest = int(min(self.lengths[item] / max(min_similarity, 1e-9), len(words.hashes)))
                lo = max(p + size - longest, int(words.offsets[text]))
                hi = min(p + longest, int(words.offsets[text + 1]))
                near = shingles[lo : hi - SHINGLE_WORDS + 1].tolist()
                score, start, end = self.similarity(item, near, min_similarity)
                if score >= min_similarity:
                    first = lo + start - int(words.offsets[text])
                    best[text, item] = max(best.get((text, item), (0.0, 0, 0)), (score, -first, end - start))
        for (text, item), (score, first, n) in sorted(best.items()):
            yield text, self.ids[item], score, -first, n


def shared_shingles(items: DataFrame, blocks: int) -> DataFrame:
    """(shingle, holders, blocks): shingles of several items, and the blocks that those are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            for texts in text_slices(batch.column("text")):
                words = split_words(texts, LETTER_OR_DIGIT)
                for i in range(len(texts)):
                    own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
                    if len(own) >= SHINGLE_WORDS:
                        own = np.unique(shingle_hashes(own, SHINGLE_WORDS)).view(np.int64)
                        columns = [pa.array(own), pa.array(np.full(len(own), block[texts.first + i]))]
                        yield pa.record_batch(columns, names=["shingle", "block"])

    held = items.select("text", _block(blocks).alias("block")).mapInArrow(run, "shingle long, block long")
    return held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.collect_set("block").alias("blocks")
    ).where("holders > 1")


def _block(blocks: int) -> Column:
    """Hashing spreads items evenly: a block has about ITEMS_AT_ONCE of them."""
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): items that stand in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are runs of letters
    and digits with A-Z lower-cased; ``first_word`` and ``n_words`` place the best match of an
    item within the document.  Whole documents are searched.  The benchmark is worked through
    in blocks of ITEMS_AT_ONCE items, each of which is sent to every task; how many items hold a
    shingle is counted over all of them.

    Items with fewer than five words can't be told from ordinary text and are left out, as are
    null texts and ids.  Items with equal texts are all reported.  Rows that repeat a document
    repeat its matches.  Without items or documents the result is empty.
    """
    docs = ids_and_texts(docs)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    ).distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    checkpoint_root(docs.sparkSession)
    shared = shared_shingles(items, blocks).checkpoint()
    found = None
    for block in range(blocks):
        part = items.where(_block(blocks) == block).toArrow()
        held = shared.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("shingle", "holders").toArrow()
        holders = dict(zip(held.column("shingle").to_numpy().view(np.uint64).tolist(), held.column("holders").to_pylist()))
        index = Benchmark.build(part.column("item_id").to_pylist(), part.column("text"), holders)
        matches = docs.mapInArrow(
            _searcher(docs.sparkSession.sparkContext.broadcast(index), min_similarity),
            "doc_id long, item_id long, similarity double, first_word long, n_words long",
        )
        found = matches if found is None else found.union(matches)
    return found


def _searcher(shared, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for texts in text_slices(batch.column("text"), 1 << 20):
                found = list(shared.value.matches(split_words(texts, LETTER_OR_DIGIT), min_similarity))
                rows = [(ids[texts.first + text], *rest) for text, *rest in found]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.record_batch(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return run
