"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingle hashes gives two signature values, its minimum and its
maximum, so half the permutations of plain MinHash suffice.  The values are cut into
bands; documents that agree on a band are candidates.  Links are never taken from the
signature: the full shingle sets of two candidates decide.

How hot groups stay spread out:

* Documents with equal shingle sets are one *text class*, represented by its smallest id;
  copies are counted before anything is shuffled and never compared with each other.
* Within a bucket, every member is compared with one hub, the member that shares most
  buckets with others (for edited copies of one text, that is the text itself).
* Members that the hub leaves in another component are compared with the rest of the
  bucket, in blocks of bounded size, so that no link is lost to the choice of the hub.

With 16 bands of 4 values a pair at similarity 0.85 is missed with probability 8e-6, and
less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.llm.components import connected_components
from taxkin.llm.words import ids_and_texts, mix, shingle_hashes, split_words, text_slices
from taxkin.session import checkpoint_root

BANDS = 16
BAND_VALUES = 4
BLOCK = 1000

_RNG = np.random.default_rng(85)
_FACTORS = _RNG.integers(1, 1 << 63, BANDS * BAND_VALUES // 2).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The minima, then the maxima, of the hashes under each permutation."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        permuted = _FACTORS[:, None] * shingles[None, at : at + (1 << 14)]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band; a band takes its values from different permutations."""
    rows = signature.reshape(BAND_VALUES, BANDS)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in rows:
        key = mix(key * np.uint64(31) + row)
    return key


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _set_fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    return (
        int(np.add.reduce(mix(shingles), dtype=np.uint64).view(np.int64)),
        int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))).view(np.int64)),
    )


def _document_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, distinct shingle hashes) of every text of the batch."""
    for texts in text_slices(batch.column("text")):
        words = split_words(texts)
        for i in range(len(texts)):
            own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
            yield texts.first + i, np.unique(shingle_hashes(own, size))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            counts, prints = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.int64)
            bands: list = [None] * n
            for row, shingles in _document_sets(batch, size):
                counts[row] = len(shingles)
                if len(shingles):
                    prints[row] = _set_fingerprint(shingles)
                    bands[row] = _signed(band_keys(min_max_signature(shingles)))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array(bands, type=pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, shingles in _document_sets(batch, size):
                yield pa.record_batch(
                    [pa.array([ids[row]], pa.int64()), pa.array([shingles.tobytes()], pa.binary())],
                    names=["doc_id", "shingles"],
                )

    return run


def _similar(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def _confirmed(percent: int):
    """Arrow UDF: whether two packed, sorted shingle sets reach the similarity."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            out.append(_similar(int((y[at] == x).sum()), len(x), len(y), percent))
        return pa.array(out, pa.bool_())

    # Annotations are set here because this module postpones their evaluation.
    run.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")


def _block_links(percent: int):
    """Links between the open members of one block and the members of another.

    An index from shingle to members gives the size of every intersection at once.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        groups = table.column("component").to_numpy()
        is_open = table.column("is_query").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
        others, queries = np.flatnonzero(~is_open), np.flatnonzero(is_open)
        found_a, found_b = [], []
        if len(others) and len(queries):
            sizes = np.array([len(sets[i]) for i in others])
            values = np.concatenate([sets[i] for i in others])
            owner = np.repeat(np.arange(len(others)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            for q in queries:
                lo, hi = np.searchsorted(values, sets[q], "left"), np.searchsorted(values, sets[q], "right")
                counts = hi - lo
                at = np.repeat(lo - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
                common = np.bincount(owner[at], minlength=len(others))
                near = 100 * common >= percent * (sizes + len(sets[q]) - common)
                near &= groups[others] != groups[q]
                # one link into each other component joins it; more would say nothing new
                _, first = np.unique(groups[others[near]], return_index=True)
                partners = ids[others[near][first]]
                found_a += [ids[q]] * len(partners)
                found_b += partners.tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    run.__annotations__ = {"table": pa.Table, "return": pa.Table}
    return run


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block: int = BLOCK
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.  Words are runs
    of non-blank bytes with A-Z lower-cased.  Two documents are linked when their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of ``percent``/100 or more;
    component_id is the smallest doc_id reachable over links, and ``kept`` marks it.

    A text with fewer words than a shingle counts as one shingle.  Null, empty and blank
    texts have no shingles and are linked with nothing.  Rows with a null doc_id are
    returned unlinked.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = ids_and_texts(docs)
    signed = docs.mapInArrow(
        _signatures(shingle_words),
        "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>",
    ).checkpoint()

    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same_set).agg(F.min("doc_id").alias("class_id"), F.any_value("bands").alias("bands"))
    )
    links = _class_links(docs, classes, shingle_words, percent, block)
    components = connected_components(links, "a", "b")
    found = (
        classes.join(components, F.col("class_id") == F.col("node"), "left")
        .select(*same_set, F.coalesce("component", "class_id").alias("component_id"))
    )
    return (
        signed.drop("bands").join(found, same_set, "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _class_links(docs: DataFrame, classes: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Confirmed links (a, b) that connect the text classes of every component."""
    banded = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("class_id").cast("decimal(38,0)")).alias("who")
    ).where("members > 1")
    # Buckets of different bands with the same members need one look only.
    shared = shared.groupBy("members", "who").agg(F.min("bucket").alias("bucket"), F.count(F.lit(1)).alias("bands"))
    members = banded.join(shared.drop("who"), "bucket").checkpoint()

    ties = members.groupBy("class_id").agg(F.sum(F.col("members") * F.col("bands")).alias("ties"))
    hubs = (
        members.join(ties, "class_id").groupBy("bucket")
        .agg(F.min_by("class_id", F.struct(-F.col("ties"), F.col("class_id"))).alias("hub"))
    )
    sets = (
        docs.join(members.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(_sets(size), "doc_id long, shingles binary").checkpoint()
    )
    pairs = members.join(hubs, "bucket").where("hub != class_id").select("hub", "class_id").distinct()
    near_hub = (
        pairs.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("_h")), "hub")
        .join(sets.select(F.col("doc_id").alias("class_id"), F.col("shingles").alias("_m")), "class_id")
        .where(_confirmed(percent)("_h", "_m"))
        .select(F.col("hub").alias("a"), F.col("class_id").alias("b"))
        .checkpoint()
    )

    # What the hub left apart: members outside the hub's component, against all others.
    components = connected_components(near_hub, "a", "b")
    placed = (
        members.join(hubs, "bucket")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id"))
        .join(components.select(F.col("node").alias("hub"), F.col("component").alias("_main")), "hub", "left")
        .withColumn("is_open", F.col("component") != F.coalesce("_main", "hub"))
    )
    open_buckets = placed.groupBy("bucket").agg(F.count_if("is_open").alias("n_open"), F.first("members").alias("n"))
    # A bucket of two was settled by the hub alone.
    placed = placed.select("bucket", "class_id", "component", "is_open").join(
        open_buckets.where("n_open > 0 AND n > 2"), "bucket"
    )
    share = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / block)).cast("int")
    part = lambda n: F.pmod(F.xxhash64("class_id"), share(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), share(n) - 1))
    queries = placed.where("is_open").select(
        "bucket", "class_id", "component", F.lit(True).alias("is_query"), part("n_open").alias("i"), every("n").alias("j")
    )
    others = placed.select(
        "bucket", "class_id", "component", F.lit(False).alias("is_query"), part("n").alias("j"), every("n_open").alias("i")
    ).select(queries.columns)
    rest = (
        queries.union(others)
        .join(sets.withColumnRenamed("doc_id", "class_id"), "class_id")
        .select("bucket", "i", "j", F.col("class_id").alias("doc_id"), "component", "is_query", "shingles")
        .groupBy("bucket", "i", "j").applyInArrow(_block_links(percent), "a long, b long")
    )
    return near_hub.union(rest)
