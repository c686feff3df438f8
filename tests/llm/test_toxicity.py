"""The clause grammar, and scores of documents kept from learning. All insults are made-up words."""

from __future__ import annotations

import random
import zlib

import pytest

from genefold.llm import toxicity
from tests.llm.conftest import prose


def test_clauses_are_scored_where_they_end():
    weight = toxicity.ClauseGrammar({"zorkle": 1.0}).weight
    lone = weight("What a zorkle. ")
    assert lone == 1.0 and weight("azorkle") == 0 and weight(None) == weight("") == 0
    assert weight("you zorkle") == weight("zorkle, you") > lone
    assert weight("I will destroy you") == weight("you I will destroy") > weight("you zorkle")
    assert weight("I will destroy it") == 0 == weight("I will destroy it. You too.")
    assert lone > weight("not a zorkle") > 0 and lone > weight("he said: a zorkle said so") > 0
    assert weight("I will not hurt you") < weight("I will hurt you")
    assert weight("I will hurt you, zorkle") > weight("I will hurt you") + weight("you zorkle")
    assert weight("zorkle zorkle") > weight("zorkle. zorkle") == 2 * lone


def plain_score(words: list[str]) -> float:
    """The rules of one clause, word by word."""
    insults = threats = 0.0
    insulted = threatened = aimed = denied = quoted = False
    for word in words:
        if word == "zorkle":
            insults += (1.25 if insulted else 1) * (1.5 if threatened else 1) * (0.4 if denied else 1)
            insulted, denied = True, False
        elif word == "hurt":
            threats += 0.2 if denied else 1
            threatened, denied = True, False
        aimed, denied, quoted = aimed or word == "you", denied or word == "never", quoted or word == "said"
    return (insults * (1.5 if aimed else 1) * (0.5 if quoted else 1)) + (3 * threats * (0.4 if quoted else 1) if aimed else 0)


def test_composed_grammar_equals_plain_rules():
    pick, grammar = random.Random(2), toxicity.ClauseGrammar({"zorkle": 1.0})
    for _ in range(2000):
        clauses = [[pick.choice(["zorkle", "hurt", "you", "never", "said", "tree"]) for _ in range(pick.randrange(7))] for _ in range(3)]
        assert grammar.weight(". ".join(map(" ".join, clauses))) == pytest.approx(sum(map(plain_score, clauses))), clauses


@pytest.fixture(scope="module")
def learned(spark):
    pick = random.Random(8)
    insults = ["zorkle", "blimbo", "fnarg", "quizzle"]
    docs, labels = [], []
    for i in range(1500):
        toxic = int(i % 5 == 0)
        words = prose(i, 60).split()
        for _ in range(3 * toxic):
            words.insert(pick.randrange(60), "you " + pick.choice(insults) + pick.choice(["", "s", "d"]))
        docs.append((i, " ".join(words), 0))
        if i % 2 or toxic:
            labels.append((i, toxic))
    docs += [(2000, None, 0), (2001, "", 0), (2002, prose(3, 20_000), 0), (0, docs[0][1], 0)]
    labels += [(2000, 1), (3000, 0), (3, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int")
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents(learned):
    docs, labels = learned
    rows = toxicity.score_documents(docs, labels).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
    asked = [(r["doc_id"] % 5 == 0, r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] < 1500]
    assert sum(a == bool(p) for a, p in asked) >= 0.95 * len(asked)
    assert not any(r["predicted"] for r in rows if r["doc_id"] >= 2000)


def test_nothing_to_learn_from(learned):
    docs, labels = learned
    assert toxicity.score_documents(docs.limit(5), labels.limit(0)).count() == 5
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
