"""Chat turns as training text, with a mask over what the model should learn to say.

A turn becomes ``### role: text</turn>`` and a line feed; a conversation is its turns in
order.  Control strings inside a role or text are broken up by a backslash, and so are backslashes
themselves, which the reader undoes.

Texts are formatted in bulk.  For a slice of turns the length of every segment gives its place in
one output buffer; each input byte is then copied to its index there, all in a few numpy
steps.  The buffer starts out full of backslashes, so the ones that are wanted are the places
left over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.llm.words import Texts, text_slices

OPEN, ROLE_END, CLOSE = "### ", ": ", "</turn>\n"
LEARNED_ROLE = "assistant"
SLICE_BYTES = 1 << 20

_BROKEN_IN_TEXTS = [b"### ", b"</turn>"]
_BROKEN_IN_ROLES = re.compile(r"(?=\\)|(?<=#)(?=## )|(?<=<)(?=/turn>)|(?<=:)(?= )")
_TURN = re.compile(f"{OPEN}(.*?){ROLE_END}(.*?){CLOSE}", re.DOTALL)
_BACKSLASH = 0x5C

FORMATTED = "conv_id long, turn long, formatted string, loss_start int, loss_end int"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _broken_places(texts: Texts) -> np.ndarray:
    """Positions in the slice that get a backslash put before them, in order."""
    data = texts.data
    places = [np.flatnonzero(data == _BACKSLASH)]
    for control in _BROKEN_IN_TEXTS:
        found = np.flatnonzero(data[: max(0, len(data) - len(control) + 1)] == control[0])
        for k, byte in enumerate(control[1:], 1):
            found = found[data[found + k] == byte]
        text = np.searchsorted(texts.bounds, found, side="right")
        places.append(found[found + len(control) <= texts.bounds[text]] + 1)
    return np.sort(np.concatenate(places))


def _copy_rows(out: np.ndarray, starts: np.ndarray, content: bytes) -> None:
    """The same bytes at every one of ``starts``."""
    out[starts[:, None] + np.arange(len(content))] = np.frombuffer(content, dtype=np.uint8)


def _assemble(texts: Texts, headers: list[bytes], header: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted segments of a slice, and where each one's text starts and ends, in characters.

    ``header[i]`` is the number of text i's header in ``headers``.
    """
    close = CLOSE.encode()
    places = _broken_places(texts)
    broken_before = np.searchsorted(places, texts.bounds)
    header_bytes = np.array([len(h) for h in headers])[header]
    text_bytes = np.diff(texts.bounds) + np.diff(broken_before)
    offsets = np.concatenate([[0], np.cumsum(header_bytes + text_bytes + len(close))])
    out = np.full(offsets[-1], _BACKSLASH, dtype=np.uint8)

    text_starts = offsets[:-1] + header_bytes
    shift = text_starts - texts.bounds[:-1] - broken_before[:-1]
    target = np.arange(len(texts.data)) + np.repeat(shift, np.diff(texts.bounds))
    marks = np.zeros(len(texts.data), dtype=np.int64)
    marks[places] = 1
    out[target + np.cumsum(marks)] = texts.data
    for number, content in enumerate(headers):
        _copy_rows(out, offsets[:-1][header == number], content)
    _copy_rows(out, offsets[1:] - len(close), close)

    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    first = characters[offsets[:-1]]
    segments = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))
    return segments, characters[text_starts] - first, characters[text_starts + text_bytes] - first


def format_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) as a segment of training text.

    ``loss_start`` and ``loss_end`` bound the text of an assistant's turn within
    ``formatted``, in characters; they are null for other roles.  A conversation's text is its segments in
    order of ``turn``, then of ``formatted``.

    A null role or text is empty.  Repeated rows are formatted each; other columns are
    ignored.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(texts.first, len(texts))
                roles = part.column("role").fill_null("").dictionary_encode()
                names = roles.dictionary.to_pylist()
                headers = [(OPEN + _BROKEN_IN_ROLES.sub(r"\\", name) + ROLE_END).encode() for name in names]
                numbers = roles.indices.to_numpy()
                segments, start, end = _assemble(texts, headers, numbers)
                unlearned = ~np.array([name == LEARNED_ROLE for name in names])[numbers]
                yield pa.record_batch(
                    [part.column("conv_id"), part.column("turn"), segments,
                     pa.array(start.astype(np.int32), mask=unlearned), pa.array(end.astype(np.int32), mask=unlearned)],
                    names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
                )

    columns = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    return turns.select(*[F.col(c).cast(kind).alias(c) for c, kind in columns.items()]).mapInArrow(run, FORMATTED)


def _restored(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in formatted text: one segment, several, or a whole conversation."""
    return [(_restored(role), _restored(text)) for role, text in _TURN.findall(formatted)]


class _Digest:
    """What is read back from one conversation, a segment at a time."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        self.formatted_chars += len(formatted)
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        if start is not None:
            learned = _restored(formatted[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and return one row of counts and digests per conversation.

    A digest needs its bytes in order, so a conversation passes through one task, but as a
    sorted stream: memory doesn't grow with its length.  Null ids form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        current, done = None, []
        for batch in batches:
            for conv_id, *segment in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(*segment)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, DIGESTS)
