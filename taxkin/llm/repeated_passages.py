"""Exact repeated passages of many bytes, found with suffix arrays over the places that can repeat.

A *window* is a string of ``length`` bytes; each is led by its *anchor*, the short gram in it
with the smallest hash.  Equal windows have equal anchors at the same place, so a suffix
array needs to hold windows of one anchor gram only, and grams spread over all tasks.

1. Neighbouring windows with one anchor form a range, about one for every 85 bytes.  Ranges
   are counted by gram and by their whole text.  Equal ranges are copies, however many there
   are, and go on as one.
2. Where a gram has several different ranges, these may share single windows: at the edges
   of copied passages.  A suffix array over their windows puts equal ones side by side, in
   order of position, so a window has an earlier copy exactly where its neighbour is equal.
3. A gram with very many different ranges, such as the edge of a passage that a third of
   all documents hold, is resolved by counting its windows' hashes instead, which Spark
   aggregates before it moves them.

Matches never cross documents.  Overlapping repeats count, and all are judged on the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.llm.words import Texts, ids_and_texts, prefix_hashes, rolling_hashes, span_hashes, text_slices
from taxkin.session import checkpoint_root

LENGTH = 200
GRAM = 32
CROWDED = 2000  # different ranges of one gram that still go into one suffix array
BUNDLE_BYTES = 1 << 20
LONGEST = 1 << 16  # a range holds fewer windows than a window has bytes
_PLACES = LONGEST << 32  # places in one document

_PLACE = "doc_id long, at long, n int"


def anchored_ranges(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of windows with one anchor: text, first window, windows, gram hash, text hash."""
    data, n = texts.data, len(texts.data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    prefix = prefix_hashes(data)
    grams = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    # The upper half of a gram's hash decides, then the earlier position.
    best = (rolling_hashes(prefix, GRAM) & np.uint64(0xFFFFFFFF00000000)) | grams
    reach, wanted = 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    # Windows that reach into the next text are none; they also part the ranges of two texts.
    anchor[text[:n] != text[length - 1 :]] = -1
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:n] != text[: n - 1])])
    starts = np.flatnonzero(new)
    ends = np.concatenate([starts[1:], [n]])
    starts, ends = starts[anchor[starts] >= 0], ends[anchor[starts] >= 0]
    at = anchor[starts]
    return (
        text[starts], starts - texts.bounds[text[starts]], ends - starts,
        span_hashes(prefix, at, at + GRAM), span_hashes(prefix, starts, ends - 1 + length),
    )


def window_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of data[s:s+length] for ``starts``, and ranks in which equal windows agree.

    Suffixes are ranked by 8 bytes, then by three times as many each round, as the ranks of
    three neighbours are joined (two, if the ranks are too large for one number).  Equal
    windows keep the order of ``starts``.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    rank = np.zeros(len(data) + length, dtype=np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | padded[k : k + len(rank)]
    rank, depth = np.unique(rank, return_inverse=True)[1].astype(np.uint64), 8
    while depth < length:
        parts, bits = (3, np.uint64(21)) if len(rank) < 1 << 21 else (2, np.uint64(32))
        reach = min(parts * depth, length)
        joined = np.zeros(len(rank) - reach + depth, dtype=np.uint64)
        for k in range(parts):
            shift = min(k * depth, reach - depth)
            joined = (joined << bits) | rank[shift : shift + len(joined)]
        rank, depth = np.unique(joined, return_inverse=True)[1].astype(np.uint64), reach
    return np.argsort(rank[starts], kind="stable"), rank


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which windows have an earlier equal one (or, without ``keep_first``, any other)."""
    order, rank = window_order(data, starts, length)
    own = rank[starts][order]
    same = own[1:] == own[:-1]
    repeated = np.zeros(len(starts), dtype=bool)
    repeated[order[1:][same]] = True
    if not keep_first:
        repeated[order[:-1][same]] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _ranges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column("text")):
                text, at, n, gram, span = anchored_ranges(texts, length)
                yield pa.record_batch(
                    [pa.array(ids[texts.first + text]), pa.array(at), pa.array(n.astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(span.view(np.int64))],
                    names=["doc_id", "at", "n", "gram", "span"],
                )

    return run


_OPEN = pa.schema([
    ("gram", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n", pa.int32()), ("bytes", pa.binary()),
])


def _open_texts(length: int):
    """The text of every open range; for crowded grams, the hash of every window instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, ranges in zip(*(batch.column(c) for c in ("doc_id", "text", "ranges"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                rows = []
                for r in ranges.as_py():
                    at, n = r["at"], r["n"]
                    part = data[at : at + n - 1 + length]
                    if r["crowded"]:
                        first = np.arange(n)
                        hashes = span_hashes(prefix_hashes(part), first, first + length).view(np.int64)
                        rows += [(h, doc.as_py(), at + k, 1, None) for k, h in enumerate(hashes.tolist())]
                    else:
                        rows.append((r["gram"], doc.as_py(), at, n, part.tobytes()))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _OPEN)], schema=_OPEN)

    return run


def _suffix_arrays(length: int, keep_first: bool):
    """Repeated windows of rows that come sorted by gram, then by position."""

    def solve(grams: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(r[4]) for r in grams])
        data = np.frombuffer(b"".join(r[4] for r in grams), np.uint8)
        n = np.array([r[3] for r in grams])
        offset = np.cumsum(sizes) - sizes
        of = np.repeat(np.arange(len(grams)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        flags = repeated_windows(data, offset[of] + inner, length, keep_first)
        breaks = np.concatenate([[0], np.cumsum(n)])
        found = []
        for i, (lo, hi) in enumerate(zip(breaks[:-1], breaks[1:])):
            if flags[lo:hi].any():
                found += [(grams[i][1], grams[i][2] + int(a), int(b - a)) for a, b in zip(*_runs(flags[lo:hi]))]
        columns = list(zip(*found)) or [()] * 3
        return pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], names=["doc_id", "at", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in _OPEN.names)):
                if size >= BUNDLE_BYTES and row[0] != bundle[-1][0]:
                    yield solve(bundle)
                    bundle, size = [], 0
                bundle.append(row)
                size += len(row[4])
        if bundle:
            yield solve(bundle)

    return run


def _cut(length: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                rows = [_without(t.as_py() or "", r.as_py() or [], length, whole_characters)
                        for t, r in zip(part.column("text"), part.column("ranges"))]
                sizes, spans, kept = zip(*rows)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept_text"],
                )

    return run


def _without(text: str, ranges: list[dict], length: int, whole_characters: bool) -> tuple[int, list[dict], bytes]:
    data = text.encode()
    if not ranges:
        return len(data), [], data
    edges = np.zeros(len(data) + 1, dtype=np.int32)
    for r in ranges:
        edges[r["at"]] += 1
        edges[r["at"] + r["n"] - 1 + length] -= 1
    starts, ends = _runs(np.cumsum(edges[:-1]) > 0)
    spans, kept, last = [], [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        if whole_characters:  # leave the ends of characters that were cut into
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
        if start < end:
            spans.append({"start": start, "end": end})
            kept.append(data[last:start])
            last = end
    return len(data), spans, b"".join([*kept, data[last:]])


def remove_repeated_passages(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = True, whole_characters: bool = False
) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (spans of bytes) and kept_text (binary).

    Every byte of a ``length``-byte string that also starts elsewhere is removed, in the same
    document or another.  With ``keep_first``, the first place of each string (by doc_id, then
    position) stays.  ``whole_characters`` shrinks spans that would split a character.

    ``docs`` has doc_id (unique) and text; other columns are ignored.  Null and empty texts
    hold nothing to remove, and rows with a null id are returned whole.  If a row is repeated,
    its text counts as one more copy.  An empty table gives an empty result.
    """
    if not GRAM <= length < LONGEST:
        raise ValueError(f"length must be from {GRAM} to {LONGEST - 1} bytes")
    checkpoint_root(docs.sparkSession)
    docs = ids_and_texts(docs)
    known, unknown = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    ranges = known.mapInArrow(_ranges(length), f"{_PLACE}, gram long, span long")
    # Most grams stand in one place only; nothing there can repeat.
    repeated_grams = ranges.groupBy("gram").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    ranges = ranges.join(repeated_grams, "gram", "left_semi").checkpoint()
    # Position in one number, so that copies are counted and their first is found by hashing.
    place = F.expr(f"cast(doc_id as decimal(19,0)) * {_PLACES}BD + (at * {LONGEST} + n)").cast("decimal(38,0)")
    spans = ranges.groupBy("gram", "span").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    shared = spans.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")

    copies = ranges.join(spans.where("copies > 1"), ["gram", "span"])
    if keep_first:
        copies = copies.where(place != F.col("first"))
    # One place of each text takes part, copied or not: different texts may share its windows.
    open_ranges = spans.join(shared, "gram")
    inner = F.expr(f"cast(pmod(first, {_PLACES}BD) as long)")
    by_document = (
        open_ranges.select(
            F.expr(f"cast(floor(first / {_PLACES}BD) as long)").alias("doc_id"),
            F.struct(
                F.floor(inner / LONGEST).alias("at"), (inner % LONGEST).cast("int").alias("n"),
                "gram", (F.col("texts") > CROWDED).alias("crowded"),
            ).alias("r"),
        ).groupBy("doc_id").agg(F.collect_list("r").alias("ranges"))
    )
    # This join and the last one read the same shuffled texts.
    texts = known.join(by_document, "doc_id").mapInArrow(
        _open_texts(length), "gram long, doc_id long, at long, n int, bytes binary"
    )
    edges = (
        texts.where("bytes IS NOT NULL").repartition("gram").sortWithinPartitions("gram", "doc_id", "at")
        .mapInArrow(_suffix_arrays(length, keep_first), _PLACE)
    )
    windows = texts.where("bytes IS NULL").drop("bytes")
    counted = windows.groupBy("gram").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).where("copies > 1")
    crowded = windows.join(counted, "gram")
    if keep_first:
        crowded = crowded.where(place != F.col("first"))

    places = [c.strip().split()[0] for c in _PLACE.split(",")]
    removed = (
        copies.select(places).union(edges).union(crowded.select(places))
        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("ranges"))
    )
    nothing = F.lit(None).cast("array<struct<at: long, n: int>>").alias("ranges")
    return known.join(removed, "doc_id", "left").union(unknown.select("doc_id", "text", nothing)).mapInArrow(
        _cut(length, whole_characters),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_text binary",
    )
