"""The exponent against a fine search, and what the placed documents add up to."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from genefold.llm import mixing
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up documents of one large, two middling and several small sources."""
    sizes = {"web": 900, "books": 200, "code": 120, **{f"tiny{i}": 20 for i in range(5)}}
    rows, i = [], 0
    for name, n in sizes.items():
        for _ in range(n):
            rows.append((i, prose(i, 20 + i % 30), name, 1.0))
            i += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string, weight double").repartition(4)


@pytest.mark.parametrize("mix", [mixing.Mix(max_repeats=2.0), mixing.Mix(max_repeats=1e9, entropy=0.4), mixing.Mix(max_repeats=1.0)])
def test_exponent_is_the_smallest_that_keeps_the_limits(spark, mix):
    tokens = [1_000_000, 300_000, 50_000, 50_000, 900]
    table = spark.createDataFrame([(t,) for t in tokens], "tokens long")

    def keeps(a: float) -> bool:
        def entropy(b):
            w = [t**b for t in tokens]
            return -sum(x / sum(w) * math.log(x / sum(w)) for x in w)

        most = entropy(1.0) + mix.entropy * (entropy(0.0) - entropy(1.0))
        return entropy(a) <= most + 1e-8 and (max(tokens) / min(tokens)) ** (1 - a) <= mix.max_repeats * (1 + 1e-8)

    found = mixing.find_exponent(table, mix)
    assert keeps(found) and (found < 1e-4 or not keeps(found - 1e-4))


def test_budgets_and_chunks(sources):
    mix = mixing.Mix(max_repeats=3.0, block_tokens=200, chunk_tokens=5000)
    rows = mixing.mix_documents(sources, mix).collect()
    used, weights, chunks = Counter(), {}, defaultdict(Counter)
    for r in rows:
        used[r["source"]] += r["n_tokens"]
        weights[r["source"]] = r["weight"]
        chunks[r["chunk"]][r["source"]] += r["n_tokens"]
    total = sum(used.values())
    assert math.isclose(sum(weights.values()), 1.0, rel_tol=1e-9)
    for name, weight in weights.items():
        assert abs(used[name] / total - weight) < 0.02, name
    assert {r["row"]["doc_id"] for r in rows} == {r["doc_id"] for r in sources.collect()}
    repeats = Counter(r["row"]["doc_id"] for r in rows)
    assert max(repeats.values()) <= 4
    assert all(n == len({r["epoch"] for r in rows if r["row"]["doc_id"] == i}) for i, n in list(repeats.items())[:50])
    web = [c["web"] / sum(c.values()) for c in chunks.values()]
    assert max(web) - min(web) < 0.25


def test_same_order_each_time(sources):
    first = [r["doc_id"] for r in mixing.in_training_order(sources).collect()]
    again = [r["doc_id"] for r in mixing.in_training_order(sources.repartition(7)).collect()]
    assert first == again and first != sorted(first)
    assert mixing.in_training_order(sources).columns == sources.columns


def test_documents_without_words_are_used(spark):
    docs = spark.createDataFrame([(0, "some words", "web")] + [(i, " ", "web") for i in range(1, 40)], "doc_id long, text string, source string")
    assert sorted(r["row"]["doc_id"] for r in mixing.mix_documents(docs).collect()) == list(range(40))


def test_odd_documents(odd_docs):
    rows = mixing.mix_documents(odd_docs).collect()
    assert {r["row"]["doc_id"] for r in rows} == {r["doc_id"] for r in odd_docs.collect()}
    assert sum(r["row"]["doc_id"] == 9 and r["epoch"] == 0 for r in rows) == 2
    assert mixing.mix_documents(odd_docs.limit(0)).count() == 0
    assert mixing.mix_documents(odd_docs.filter("doc_id IN (0, 1, 2)")).count() == 4
