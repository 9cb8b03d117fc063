"""Token counts by greedy longest match, in linear time and without building the pieces.

The vocabulary becomes a trie.  Every node has a failure link and a *popped* count: when
no vocabulary entry continues the text read so far, the pieces that are certain by then
are counted and the automaton goes on with what is left of the text, never reading a byte
twice.  All words of a slice walk through the automaton side by side, longest first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxkin.llm.words import ids_and_texts, split_words, text_slices

FEW_WORDS = 16


@dataclass
class LongestMatch:
    """Automaton tables by node; ``step[row[node], byte]`` is the next node or -1."""

    row: np.ndarray
    step: np.ndarray
    fail: np.ndarray
    popped: np.ndarray  # pieces that are certain when the failure link is taken
    at_end: np.ndarray  # pieces that are left when the word ends at this node

    @classmethod
    def build(cls, vocabulary: Iterable[bytes]) -> "LongestMatch":
        """``vocabulary`` holds every single byte, so that any text can be cut into pieces."""
        children: list[dict[int, int]] = [{}]
        is_piece, parent = [False], [(0, 0)]
        for piece in sorted(set(vocabulary) | {bytes([b]) for b in range(256)}, key=len):
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                    parent.append((node, byte))
                node = children[node][byte]
            is_piece[node] = True
        n = len(children)
        fail, popped, at_end = np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n, np.int32)
        for node in _by_depth(children):
            if is_piece[node]:
                popped[node] = at_end[node] = 1
                continue
            above, byte = parent[node]
            count, at = popped[above], fail[above]
            while byte not in children[at]:
                count, at = count + popped[at], fail[at]
            fail[node], popped[node] = children[at][byte], count
            at_end[node] = count + at_end[fail[node]]
        inner = [i for i in range(n) if children[i]]
        row = np.zeros(n, np.int32)
        row[inner] = np.arange(1, len(inner) + 1)
        step = np.full((len(inner) + 1, 256), -1, np.int32)
        for i in inner:
            step[row[i], list(children[i])] = list(children[i].values())
        return cls(row, step, fail, popped, at_end)

    def advance(self, state: np.ndarray, byte: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Next states; ``count`` grows by the pieces that became certain."""
        after = self.step[self.row[state], byte]
        stuck = np.flatnonzero(after < 0)
        while len(stuck):
            at = state[stuck]
            count[stuck] += self.popped[at]
            state[stuck] = self.fail[at]
            after[stuck] = self.step[self.row[state[stuck]], byte[stuck]]
            stuck = stuck[after[stuck] < 0]
        return after

    def finish(self, state: int, data: bytes) -> int:
        """Pieces of one word's remaining bytes, for the few words longer than all others."""
        count, row, step, fail, popped = 0, self.row, self.step, self.fail, self.popped
        for byte in data:
            after = step.item(row.item(state), byte)
            while after < 0:
                count += popped.item(state)
                state = fail.item(state)
                after = step.item(row.item(state), byte)
            state = after
        return count + self.at_end.item(state)

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, before: bytes = b"") -> np.ndarray:
        """Number of pieces of every word data[start:end], each preceded by ``before``."""
        order = np.argsort(start - end, kind="stable")
        start, length = start[order], (end - start)[order]
        state, count = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        for byte in before:
            state = self.advance(state, np.full(len(order), byte, np.uint8), count)
        depth, active = 0, len(order)
        while True:
            going = int(np.searchsorted(-length, -depth, side="left"))
            count[going:active] += self.at_end[state[going:active]]
            active = going
            if active <= FEW_WORDS:
                break
            state[:active] = self.advance(state[:active], data[start[:active] + depth], count[:active])
            depth += 1
        for i in range(active):
            count[i] += self.finish(int(state[i]), data[start[i] + depth : start[i] + length[i]].tobytes())
        out = np.empty_like(count)
        out[order] = count
        return out


def _by_depth(children: list[dict[int, int]]) -> Iterator[int]:
    level = list(children[0].values())
    while level:
        yield from level
        level = [below for node in level for below in children[node].values()]


@lru_cache(maxsize=2)
def _automaton(rank_file: bytes) -> LongestMatch:
    return LongestMatch.build(base64.b64decode(line.split()[0]) for line in rank_file.splitlines())


def count_pieces(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every whole text; other columns are ignored.

    Words are runs of non-blank bytes, letter case kept.  Each is cut, with one blank before
    it, into the longest vocabulary entries from left to right.  Null, empty and blank texts
    have no words.  Repeated rows and null ids are kept; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(rank_file)
        for batch in batches:
            n_words, n_tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for texts in text_slices(batch.column("text")):
                words = split_words(texts, lower=False)
                total = np.concatenate([[0], np.cumsum(automaton.count(words.data, words.start, words.end, b" "))])
                rows = slice(texts.first, texts.first + len(texts))
                n_words[rows] = np.diff(words.offsets)
                n_tokens[rows] = np.diff(total[words.offsets])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_tokens)], names=["doc_id", "n_words", "n_tokens"]
            )

    docs = ids_and_texts(docs)
    return docs.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
