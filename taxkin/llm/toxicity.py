"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over *telling* words: those that are significantly more, or less,
frequent in toxic examples.  A text is compared with labelled examples by exact cosine
similarity; the nearest ones vote with their similarity, and the votes form the score.

The examples stand in an inverted index cut into blocks.  Each block keeps the largest
weight of every word, which bounds the similarity that any of its examples can reach;
blocks whose bound is below the k-th best similarity found so far are not opened.

Examples are a random sample of the labelled rows, ``EXAMPLES`` at most, so the index has
a fixed greatest size and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.llm.words import LETTER_OR_DIGIT, ids_and_texts, split_words, text_slices

EXAMPLES = 20_000
NEIGHBOURS = 25
BLOCK = 128
MIN_CHI_SQUARE = 30.0  # beyond chance among some hundred thousand distinct words
PRIOR_VOTES = 1.0


@dataclass
class Examples:
    """Labelled examples as an inverted index with block maxima.

    Postings of block b are at block_start[b]:block_start[b+1], by word; ``limit`` has the
    largest weight of every word (row) in every block (column).
    """

    words: np.ndarray  # sorted hashes of the telling words
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    rate_without_words: float  # share of toxic examples among those without a telling word
    rate: float
    posting_word: np.ndarray
    posting_example: np.ndarray
    posting_weight: np.ndarray
    block_start: np.ndarray
    limit: np.ndarray

    @classmethod
    def build(cls, words, idf, ids, toxic, found: list[tuple[np.ndarray, np.ndarray]]) -> "Examples":
        """``found`` has for every example the positions of its telling words and their counts."""
        vectors = [weigh(counts, idf[at]) for at, counts in found]
        word = np.concatenate([at for at, _ in found] or [np.zeros(0, np.int64)]).astype(np.int64)
        example = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
        weight = np.concatenate(vectors or [np.zeros(0)])
        blocks = max(1, -(-len(found) // BLOCK))
        limit = np.zeros((len(words), blocks))
        np.maximum.at(limit, (word, example // BLOCK), weight)
        order = np.lexsort((example, word, example // BLOCK))
        empty = np.array([len(at) == 0 for at, _ in found], dtype=bool)
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
        return cls(
            words, idf, ids, toxic, (toxic[empty].sum() + rate) / (empty.sum() + 1.0), rate, word[order],
            example[order], weight[order], np.searchsorted(example[order] // BLOCK, np.arange(blocks + 1)), limit,
        )

    def nearest(self, at: np.ndarray, query: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples and their cosines; ties go to the earlier example."""
        bounds = query @ self.limit[at]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        weights = np.zeros(len(self.words))
        weights[at] = query
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) == k and bounds[block] < scores[-1] - 1e-9):
                break
            lo, hi = self.block_start[block], self.block_start[block + 1]
            first = block * BLOCK
            own = np.bincount(
                self.posting_example[lo:hi] - first, weights[self.posting_word[lo:hi]] * self.posting_weight[lo:hi]
            )
            hit = np.flatnonzero(own > 0)
            best, scores = np.concatenate([best, hit + first]), np.concatenate([scores, own[hit]])
            order = np.lexsort((best, -np.round(scores, 9)))[:k]
            best, scores = best[order], scores[order]
        return best, scores

    def score(self, at: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Probability of being toxic, and the ids of the examples that voted."""
        if not len(at):
            return float(self.rate_without_words), []
        near, similarity = self.nearest(at, weigh(counts, self.idf[at]))
        votes = similarity**2
        score = (votes @ self.toxic[near] + PRIOR_VOTES * self.rate) / (votes.sum() + PRIOR_VOTES)
        return float(score), self.ids[near].tolist()


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text, scaled to length 1."""
    weights = (1 + np.log(counts)) * idf
    return weights / (np.sqrt((weights**2).sum()) or 1.0)


def _word_counts(column: pa.Array, among: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct word hashes of every text with their counts; positions in ``among`` if given."""
    for texts in text_slices(column):
        words = split_words(texts, LETTER_OR_DIGIT)
        found, offsets = words.hashes, words.offsets
        if among is not None:
            at = np.searchsorted(among, found)
            at[at == len(among)] = 0
            hit = np.flatnonzero(among[at] == found) if len(among) else np.zeros(0, np.int64)
            found, offsets = at[hit], np.searchsorted(hit, offsets)
        for i in range(len(texts)):
            yield np.unique(found[offsets[i] : offsets[i + 1]], return_counts=True)


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [w.view(np.int64) for w, _ in _word_counts(batch.column("text"))]
        yield pa.record_batch(
            [batch.column("toxic"), pa.array(words, pa.list_(pa.int64()))], names=["toxic", "words"]
        )


def learn_examples(docs: DataFrame, labels: DataFrame, usable: Column) -> Examples:
    """Sample labelled rows for which ``usable`` holds, choose telling words and build the index.

    ``labels`` has doc_id and toxic (0 or 1; rows with nulls are left out).
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    sample = (
        known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    )
    # At most EXAMPLES rows of 12 bytes.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").checkpoint()
    n, n_toxic = chosen.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = (
        chosen.select("toxic", "text").mapInArrow(_example_words, "toxic int, words array<long>")
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("toxic").alias("df_toxic"))
    )
    # Chi-square of the 2x2 table of word presence and label.
    cross = F.col("df_toxic") * n - F.col("df") * n_toxic
    scale = F.col("df").cast("double") * (n - F.col("df")) * n_toxic * (n - n_toxic)
    telling = (
        seen.where(scale > 0).where(F.col("df_toxic") * n > F.col("df") * n_toxic)
        .where(cross.cast("double") * cross * n / scale >= MIN_CHI_SQUARE).select("word", "df").toPandas()
    )
    words = telling["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, idf = words[order], np.log((n + 1) / telling["df"].to_numpy(np.float64)[order])

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_word_counts(batch.column("text"), words))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([a for a, _ in found], pa.list_(pa.int64())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))],
                names=["doc_id", "toxic", "at", "counts"],
            )

    # Ids, labels and telling words of the examples only: a few numbers for each.
    rows = chosen.mapInArrow(restrict, "doc_id long, toxic int, at array<long>, counts array<long>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    found = [(np.asarray(a, np.int64), np.asarray(c, np.int64)) for a, c in zip(rows["at"], rows["counts"])]
    return Examples.build(words, idf, rows["doc_id"].to_numpy(), rows["toxic"].to_numpy(np.float64), found)


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """(doc_id, score, neighbours) of every whole text: one row per row of ``docs``.

    ``score`` is the probability of the label toxic = 1; ``neighbours`` are the ids of the
    examples that voted, nearest first.  Null and empty texts, and texts without a telling
    word, get the toxic share of such examples.  Without any labels every score is 0.5.
    Columns other than doc_id and text are ignored; repeated rows and null ids are kept.
    """
    docs = ids_and_texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(learn_examples(docs, labels, usable))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = shared.value
        for batch in batches:
            scored = [examples.score(at, counts) for at, counts in _word_counts(batch.column("text"), examples.words)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([n for _, n in scored], pa.list_(pa.int64()))],
                names=["doc_id", "score", "neighbours"],
            )

    return docs.mapInArrow(run, "doc_id long, score double, neighbours array<long>")
