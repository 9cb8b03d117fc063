"""Language-model scores from a probabilistic suffix tree over words.

Contexts (the last words before a token) become states of the tree if what follows them
differs enough from what follows their own shorter suffix.  A token is scored in the state
of the longest suffix known.  Each state lists the next words that it was seen with at least
``MIN_COUNT`` times, with discounted relative frequencies; what the discounts leave goes to all
other words, in proportion to the shorter suffix, so every distribution sums to one over the
vocabulary and the estimated number of unseen words.

The tree grows with the corpus and is a distributed table of (key, value).  The log probability
of a text is the sum of the values of its words and of their runs up to ``DEPTH`` + 1 words: a
run adds what its last word gains by being listed, and, as the state of the word that follows,
the weight of unlisted words.  Keys with a share of at least ``MIN_SHARE`` of all tokens, at
most 1 / MIN_SHARE for each length, go to every task; all others meet the table in a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.llm.stored import scratch_tables, shuffles_deleted, stored
from taxkin.llm.words import Texts, ids_and_texts, mix, split_words, text_slices

DEPTH = 2
MIN_COUNT = 2
MIN_SHARE = 1e-6
DISCOUNT = 0.6
GAIN_PER_WORD = 4.0  # nats that a state has to gain for each word it lists
SLICE_BYTES = 4 << 20
FILTER_BITS = 27
SHARE_TOKENS = 1 << 19  # tokens for each share in which runs are counted or looked up
LOOKUPS = 4
BATCH_TEXTS = 1 << 16  # so that a text's place in its batch takes two bytes

END = np.uint64(0x9D5C0F7A3B21E687)  # stands for the end of a text
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _join(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a run from those of the run without its last word and without its first."""
    return mix(first * _FACTOR + last)


class _Known:
    """Counts and values of a table of distinct keys, sorted; ``find`` gives a key's place in it.

    Keys are hashes and so spread evenly: their first bits lead close to the place.  Both ``values`` and
    ``logs`` end with a 0 for keys that are not found.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, values: np.ndarray) -> None:
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        sizes = np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << bits)
        self.starts, self.steps = np.cumsum(sizes) - sizes, int(sizes.max())
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.values, self.counts = np.append(values, 0.0), np.append(counts, 0)
        self.logs = np.log10(self.counts + 1.0)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of every key, or -1."""
        at = self.starts[keys >> self.shift]
        for _ in range(self.steps):
            at += self.keys[at] < keys
        return np.where((self.keys[at] == keys) & (at < len(self.keys) - 1), at, -1)


def _summed_by_key(keys: np.ndarray, counts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts and values."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64), np.bincount(at, values, len(keys))


def _columns(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts (0 for runs) and values of a part of the tree's table."""
    n, value = (rows.column(c).fill_null(0).to_numpy() for c in ("n", "value"))
    return rows.column("key").to_numpy().view(np.uint64), n, value


def token_sequence(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a slice, an end before the first text and after each; and their offsets.

    Tokens of text i are at offsets[i]:offsets[i+1], its end included.
    """
    words = split_words(texts)
    offsets = words.offsets + np.arange(len(texts) + 1) + 1
    tokens = np.full(len(words.hashes) + len(texts) + 1, END, dtype=np.uint64)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[offsets - 1] = False
    tokens[is_word] = words.hashes
    return tokens, offsets


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of about SLICE_BYTES of text at a time, an end before the first text and after each."""
    for batch in batches:
        column = batch.column("text")
        for block in text_slices(column, SLICE_BYTES):
            slices = text_slices(column.slice(block.first, len(block)))
            yield np.concatenate([[END], *(token_sequence(texts)[0][1:] for texts in slices)])


def runs(tokens: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For length 1, 2, ...: the hash of the run that ends at each token, and whether it lies in one text."""
    keys, whole = tokens, np.ones(len(tokens), dtype=bool)
    yield keys, whole
    for length in range(2, longest + 1):
        keys = np.concatenate([keys[:1], _join(keys[:-1], keys[1:])])
        whole = np.concatenate([[False], whole[:-1] & ((tokens[:-1] != END) | (length == 2))])
        yield keys, whole


@dataclass
class SuffixTree:
    """``table`` has (key, n, seen, value): n is null but for words by themselves.

    A key has up to two rows, as a run and as a state; their values add up.
    """

    table: DataFrame
    total: int  # training tokens
    vocabulary: int  # distinct ones
    unknown: float  # log probability of an unseen word


@dataclass
class FrequentKeys:
    keys: np.ndarray  # sorted
    counts: np.ndarray  # 0 for runs of several words
    values: np.ndarray
    others: bytes  # packed filter of the other runs in the tree


def key_filter(keys: DataFrame) -> bytes:
    """One bit for every value of the last FILTER_BITS bits of a key, set where some key has it; packed.

    It only spares work: what passes by chance is not found in the table later.
    """
    slot = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = keys.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits"))
    out = np.zeros((1 << (FILTER_BITS - 15), 4096), dtype=np.uint8)
    for part, bits in parts.collect():
        out[part] = np.frombuffer(bits, dtype=np.uint8)
    return zlib.compress(out.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.uint8)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word hash, and the end of a text, occurs in the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in token_blocks(batches):
            words, n = np.unique(tokens[1:], return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _share_bits(tokens: int) -> int:
    """How many first bits of a key tell its share, so that shares stay small however many tokens there are."""
    return max(1, (tokens // SHARE_TOKENS).bit_length())


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i+1]] as the bytes of row i."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked_column(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _by_first_bits(keys: np.ndarray) -> np.ndarray:
    """An order of the keys by their first bits, in which equal keys are neighbours but for rare exceptions.

    Sorting these bits together with the places is much faster than np.argsort.
    """
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort(keys & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)


def _dealt(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each share of the ordered keys, with the packed columns of its keys."""
    shares = np.arange(1 << bits, dtype=np.uint64)
    bounds = np.append(np.searchsorted(keys >> np.uint64(64 - bits), shares), len(keys))
    packed = {name: _packed(column, bounds) for name, column in columns.items()}
    rows = pa.RecordBatch.from_pydict({"share": pa.array(shares.view(np.int64)), **packed})
    return rows.filter(pa.array(np.diff(bounds) > 0))


def _add_up(share: pa.Table) -> pa.Table:
    """Repeated runs of one share, with their counts over all texts."""
    kinds = {"context": np.uint64, "shorter": np.uint64, "n": np.uint32}
    context, shorter, n = [_unpacked_column(share.column(c), kind) for c, kind in kinds.items()]
    keys = _join(context, shorter)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n = np.add.reduceat(n[order], first, dtype=np.int64)
    first, n = first[n >= MIN_COUNT], n[n >= MIN_COUNT]
    columns = {"key": keys[first], "n": n, "context": context[order[first]], "shorter": shorter[order[first]]}
    return pa.table({name: pa.array(c.view(np.int64)) for name, c in columns.items()})


def _packed_runs(docs: DataFrame, depth: int, shorter_runs: bytes, total: int) -> DataFrame:
    """Runs of depth + 1 words with their counts, packed by share for each block of text.

    Runs are left out if the run without their last or first word doesn't pass ``shorter_runs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shorter_runs)
    bits = _share_bits(total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter_runs = _unpacked(shared.value)
        for tokens in token_blocks(batches):
            (shorter, _), (keys, whole) = list(runs(tokens, depth + 1))[-2:]
            passed = _passes(shorter_runs, shorter)
            at = np.flatnonzero(whole[1:] & passed[:-1] & passed[1:]) + 1
            at = at[_by_first_bits(keys[at])]
            keys = keys[at]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            n = np.diff(np.append(first, len(keys))).astype(np.uint32)
            at = at[first]
            yield _dealt(keys[first], bits, {"context": shorter[at - 1], "shorter": shorter[at], "n": n})

    return docs.select("text").mapInArrow(run, "share long, context binary, shorter binary, n binary")


def _count_next(docs: DataFrame, depth: int, shorter_runs: bytes, total: int) -> DataFrame:
    """(key, n, context, shorter): repeated runs of depth + 1 words, and the runs without the last or first.

    Most runs occur once, so they are moved as packed arrays, and rows are made of repeated ones only.
    """
    packed = _packed_runs(docs, depth, shorter_runs, total)
    return packed.groupBy("share").applyInArrow(_add_up, "key long, n long, context long, shorter long")


def unseen_word_log_p(counts: DataFrame) -> tuple[int, int, float]:
    """Training tokens, distinct ones, and the log probability of one word that training didn't have.

    Unseen words share what the discounts of the single words leave.  Their number is estimated from how
    many words were seen once and twice (Chao's lower bound), and is at least that of the words seen.
    """
    total, vocabulary, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    unseen = max(vocabulary, once * (once - 1) / (2 * (twice + 1)), 1)
    return total, vocabulary, math.log(max(DISCOUNT * vocabulary, 1e-300) / max(total, 1) / unseen)


def _states(found: DataFrame, level: DataFrame) -> DataFrame:
    """(context, total, rest): contexts that pass the divergence test, with the log weight of unlisted words.

    ``found`` has the words listed behind each context, ``level`` how often each context occurs.
    """
    n = F.col("n") - DISCOUNT
    sums = found.groupBy("context").agg(
        F.count(F.lit(1)).alias("listed"), F.sum(n).alias("mass"), F.sum(F.exp("shorter_log_p")).alias("shorter"),
        F.sum(n * (F.log(n) - F.col("shorter_log_p"))).alias("gain"),
    ).join(level.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
    left = F.greatest(1 - F.col("mass") / F.col("total"), F.lit(1e-12))
    rest = F.log(left / F.greatest(1 - F.col("shorter"), F.lit(1e-12)))
    gain = F.col("gain") - F.col("mass") * F.log("total") + F.col("total") * left * rest
    return sums.where(gain >= GAIN_PER_WORD * (F.col("listed") + 1)).select("context", "total", rest.alias("rest"))


def learn_tree(docs: DataFrame, counts: DataFrame, depth: int = DEPTH) -> SuffixTree:
    """Learn a tree from all texts of ``docs``; ``counts`` are their word counts."""
    total, vocabulary, unknown = unseen_word_log_p(counts)
    root = F.log((F.col("n") - DISCOUNT) / max(total, 1))
    level = counts.select(F.col("word").alias("key"), "n", root.alias("log_p"))
    # The values of known words are relative to an unseen one.
    table = level.select("key", "n", F.col("n").alias("seen"), (F.col("log_p") - unknown).alias("value"))
    with scratch_tables(docs.sparkSession, "word-runs") as store:
        for length in range(1, depth + 1):
            level = level.where(F.col("n") >= MIN_COUNT)
            shorter = level.select(F.col("key").alias("shorter"), F.col("log_p").alias("shorter_log_p"))
            with scratch_tables(docs.sparkSession, "repeated-runs") as briefly:
                found = briefly(_count_next(docs, length, key_filter(level), total))
                found = briefly(found.join(shorter, "shorter").drop("shorter"))
                states = store(_states(found, level))
                own = F.log((F.col("n") - DISCOUNT) / F.col("total"))
                level = store(found.join(states, "context", "left").select(
                    "key", "n", F.coalesce(own, "shorter_log_p").alias("log_p"),
                    (own - F.col("shorter_log_p") - F.col("rest")).alias("value"),
                ))
            none = F.lit(None).cast("long").alias("n")
            table = table.union(states.select("context", none, "total", "rest")).union(
                level.where("value IS NOT NULL").select("key", none, F.col("n").alias("seen"), "value")
            )
        return SuffixTree(stored(table, "suffix-tree"), total, vocabulary, unknown)


def frequent_keys(tree: SuffixTree) -> FrequentKeys:
    is_frequent = F.col("seen") >= max(MIN_COUNT, int(MIN_SHARE * tree.total))
    found = tree.table.where(is_frequent).select("key", "n", "value").toArrow()
    return FrequentKeys(*_summed_by_key(*_columns(found)), key_filter(tree.table.where(~is_frequent & F.col("n").isNull())))


def _sums(texts: Texts, frequent: _Known, others: np.ndarray) -> dict[str, pa.Array]:
    """Per text: what the frequent keys add to both scores, and the other keys in order of their tokens."""
    tokens, offsets = token_sequence(texts)
    (words, _), *longer = [(run[1:], whole[1:]) for run, whole in runs(tokens, DEPTH + 1)]
    at = frequent.find(words)
    added, keys, is_open = frequent.values[at], [words], [at < 0]
    for run, whole in longer:
        found = np.where(whole, frequent.find(run), -1)
        added = added + frequent.values[found]
        keys.append(run)
        is_open.append(whole & (found < 0) & _passes(others, run))
    bounds = offsets - 1
    keys, is_open = np.stack(keys, axis=1), np.stack(is_open, axis=1)

    def per_text(x: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])

    rare = np.concatenate([[0], np.cumsum(is_open.sum(axis=1))])[bounds]
    return {
        "n_tokens": pa.array(np.diff(bounds)), "n_frequent": pa.array(per_text(at >= 0)), "model": pa.array(per_text(added)),
        "base": pa.array(per_text(frequent.logs[at])), "rare": _packed(keys[is_open], rare),
    }


def _requests(summed: DataFrame, lookup: int, bits: int) -> DataFrame:
    """The keys in ``rare`` that belong to this lookup, packed by share and batch, with their texts' places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_texts = batch.column("batch").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(of_texts)) + 1), len(of_texts)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                rare = batch.column("rare").slice(lo, hi - lo)
                keys = _unpacked_column(rare, np.uint64)
                sizes = pc.binary_length(rare).to_numpy() // 8
                places = np.repeat(batch.column("place").to_numpy()[lo:hi].astype(np.uint16), sizes)
                chosen = keys.view(np.int64) % LOOKUPS == lookup
                keys, places = keys[chosen], places[chosen]
                order = _by_first_bits(keys)
                rows = _dealt(keys[order], bits, {"keys": keys[order], "places": places[order]})
                yield rows.append_column("batch", pa.array(np.full(len(rows), of_texts[lo])))

    packed = summed.select("batch", "place", "rare").where("length(rare) > 0")
    return packed.mapInArrow(run, "share long, keys binary, places binary, batch long")


def _known_keys(table: DataFrame, lookup: int, bits: int) -> DataFrame:
    """The rows of the tree's table that belong to this lookup, packed by share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, values = _columns(batch)
            order = _by_first_bits(keys)
            columns = {"keys": keys[order], "counts": counts[order].astype(np.int64), "values": values[order]}
            yield _dealt(keys[order], bits, columns)

    rows = table.where(F.pmod("key", F.lit(LOOKUPS)) == lookup).select("key", "n", "value")
    return rows.mapInArrow(run, "share long, keys binary, counts binary, values binary")


def _answers(requests: pa.Table, rows: pa.Table) -> pa.Table:
    """Counts and values of the requested keys that a share of the tree's table has."""
    kinds = {"keys": np.uint64, "counts": np.int64, "values": np.float64}
    known = _Known(*_summed_by_key(*(_unpacked_column(rows.column(c), kind) for c, kind in kinds.items())))
    at = known.find(_unpacked_column(requests.column("keys"), np.uint64))
    ends = np.cumsum(pc.binary_length(requests.column("keys")).to_numpy() // 8)
    found = at >= 0
    bounds = np.append(0, np.cumsum(found))[np.append(0, ends).astype(np.int64)]
    at, places = at[found], _unpacked_column(requests.column("places"), np.uint16)[found]
    columns = {"places": places, "counts": known.counts[at], "values": known.values[at]}
    return pa.table({"batch": requests.column("batch"), **{name: _packed(c, bounds) for name, c in columns.items()}})


def _sums_of_batch(answers: pa.Table) -> pa.Table:
    """What the answers add to each text of one batch."""
    kinds = {"places": np.uint16, "counts": np.int64, "values": np.float64}
    places, counts, values = [_unpacked_column(answers.column(c), kind) for c, kind in kinds.items()]
    weights = {"_known": counts > 0, "_base": np.log10(counts + 1.0), "_model": values}
    sums = {name: np.bincount(places, w).astype(np.int64 if name == "_known" else np.float64) for name, w in weights.items()}
    place = np.arange(len(sums["_known"]), dtype=np.int32)
    return pa.table({"batch": np.full(len(place), answers.column("batch")[0].as_py()), "place": place, **sums})


def _rare_sums(summed: DataFrame, tree: SuffixTree) -> DataFrame:
    """What the keys in ``rare`` add to each text's counts and scores.

    Keys are looked up in LOOKUPS parts, one after the other, so only one part is moved at a time.
    """
    bits = _share_bits(summed.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0])
    parts = []
    for lookup in range(LOOKUPS):
        known = _known_keys(tree.table, lookup, bits)
        answers = _requests(summed, lookup, bits).groupBy("share").cogroup(known.groupBy("share")).applyInArrow(
            _answers, "batch long, places binary, counts binary, values binary"
        )
        parts.append(stored(answers.groupBy("batch").applyInArrow(
            _sums_of_batch, "batch long, place int, _known long, _base double, _model double"
        ), "rare-sums"))
    sums = [F.sum(c).alias(c) for c in ("_known", "_base", "_model")]
    return reduce(DataFrame.union, parts).groupBy("batch", "place").agg(*sums)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a model learned from the rows for which ``training`` holds.

    One row per row of ``docs`` (doc_id, text): n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score, both log10 probabilities of the text.  Tokens are
    runs of non-blank bytes with A-Z lower-cased, then one end.  The base score takes every
    token by itself with add-one smoothing; the score is the suffix tree's.

    Null and empty texts consist of their end.  Without any training text both scores are 0.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    training = docs.where(training).select(F.col("text").cast("string").alias("text"))
    docs = ids_and_texts(docs)
    with shuffles_deleted(docs.sparkSession):
        with scratch_tables(docs.sparkSession, "word-counts") as store:
            tree = learn_tree(training, store(count_words(training)))
        shared = docs.sparkSession.sparkContext.broadcast(frequent_keys(tree))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _Known(shared.value.keys, shared.value.counts, shared.value.values)
        others = _unpacked(shared.value.others)
        first = TaskContext.get().partitionId() << 32
        parts = (batch.slice(at, BATCH_TEXTS) for batch in batches for at in range(0, batch.num_rows, BATCH_TEXTS))
        for number, batch in enumerate(parts, first):
            for texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                place = np.arange(texts.first, texts.first + len(texts), dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "batch": np.full(len(texts), number), "place": place, **_sums(texts, frequent, others)
                })

    summed = stored(docs.mapInArrow(
        run, "doc_id long, batch long, place int, n_tokens long, n_frequent long, model double, base double, rare binary"
    ), "text-sums")
    added = _rare_sums(summed, tree)
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    size = float(np.log10(tree.total + tree.vocabulary + 1))
    return summed.drop("rare").join(added, ["batch", "place"], "left").select(
        "doc_id", "n_tokens", plus("n_frequent", "_known").alias("n_known"),
        F.lit(tree.total).cast("long").alias("train_tokens"),
        (plus("base", "_base") - F.col("n_tokens") * size).alias("base_score"),
        ((plus("model", "_model") + F.col("n_tokens") * tree.unknown) / math.log(10) if tree.total else F.lit(0.0)).alias("score"),
    )
