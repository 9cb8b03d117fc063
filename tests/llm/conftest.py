import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component string, bucket int, n int"


def _prose(seed: int, n: int) -> str:
    """Made-up words, enough of them to be all but unique."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeo", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def prose():
    return _prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made up for the tests: nulls, blanks, ties, copies, a long text, columns with clashing names."""
    base = _prose(1, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    texts = [None, "", " \n\t ", "one", base, base, near, _prose(2, 80), "Ä " * 300, _prose(3, 9000), "x" * 5000,
             _prose(4, 60) + " " + " ".join(words[10:80]), "it's 12 o'clock\r\n  now"]
    rows = [(i, t, "en" if i % 2 else None, "c", i, 1) for i, t in enumerate(texts)]
    rows.append((None, base, None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts_of():
    return lambda df: {r.doc_id: r.text or "" for r in df.collect() if r.doc_id is not None}
