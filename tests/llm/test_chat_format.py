"""Chat turns written as training text and read back."""

import hashlib
import random

from taxkin.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"


def _turns():
    """Made-up chats of control strings and pieces of them, with nulls and repeated rows."""
    pick = random.Random(5)
    pieces = ["### ", "#", " ", "</turn>", "</turn>\n", "<", "/turn>", "\\", "\n", ": ", ":", "ä", "𝄞", "word", "assistant"]
    rows = [(c, t, pick.choice(["user", "assistant", "### user: x", "a\\:", None]), "".join(pick.choices(pieces, k=pick.randint(0, 12))))
            for c in range(60) for t in range(pick.randint(1, 6))]
    rows += [(100, 0, "user", None), (100, 1, "assistant", None), (100, 2, "assistant", "x" * 3_000_000), (101, 0, "assistant", "hi")]
    return [(*r, 1) for r in [*rows, rows[4]]]


def test_conversations_read_back_as_they_were(spark):
    rows = _turns()
    formatted = chat_format.format_turns(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    chats = {}
    for r in sorted(formatted, key=lambda r: (r.conv_id, r.turn, r.formatted)):
        chats[r.conv_id] = chats.get(r.conv_id, "") + r.formatted
    for conv_id, text in chats.items():
        expected = [(t, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id]
        got = chat_format.read_turns(text)
        assert sorted(got) == sorted((role, said) for _, role, said in expected)
        assert text.count("</turn>") == text.count("### ") == len(expected)


def test_digests_cover_every_turn_and_the_learned_text(spark):
    rows = _turns()
    formatted = chat_format.format_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    assert set(got) == {r[0] for r in rows}
    repeated = rows[-1][0]
    for conv_id, r in got.items():
        turns = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        if conv_id != repeated:
            said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
            assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
            assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_turns_no_conversations(spark):
    formatted = chat_format.format_turns(spark.createDataFrame([], SCHEMA))
    assert chat_format.conversation_digests(formatted).count() == 0
