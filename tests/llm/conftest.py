"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = "alpha beta gamma delta river stone cloud maple quiet orbit lamp field winter paper green house seven music table ocean".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of about twelve."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + pick.choice(["", "s", "er", "ing", "ly"]) + str(pick.randrange(40)) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, very long and non-ASCII texts, made up for the tests."""
    long = prose(1, 30_000)
    shared = prose(2, 60)
    return [
        None, "", " \t\n\r\x0b\x0c ", "one", "One two three", "ÉTÉ Straße ΣΊΣΥΦΟΣ 東京 🙂 x y z\x1c\x85w",
        long, long, long + " tail", prose(3, 400), prose(4, 120) + "\n" + shared, shared + "\n" + prose(5, 150),
        "same words again " * 50, "a\n\na\n  \nb\r\nb\r\n", prose(6, 36), prose(6, 35), "<|endoftext|> mixed <|startoftext|>text",
        "don't WE'LL 123 4.5 ½ ²x _under_ --- ...", "é ﬁ 가 \x00 nul", "x" * 3000,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with repeated rows, a null source and columns whose names operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), f"k{i}", i, [i], "r") for i, t in enumerate(odd_texts)]
    rows += [rows[9], rows[0]]
    schema = ("doc_id long, text string, source string, n_chars long, key string, tokens int, lines array<int>, row string")
    return spark.createDataFrame(rows, schema).repartition(3)
