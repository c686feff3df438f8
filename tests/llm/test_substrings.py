"""Removed word windows against a count of all windows."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from genefold.llm import substrings
from genefold.llm.common import short_batches


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        found.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


@pytest.mark.parametrize("window", [35, 3])
def test_odd_documents(odd_docs, window):
    rows = odd_docs.select("doc_id", "text").collect()
    expected = Counter(zip([r["doc_id"] for r in rows], plain_removal([r["text"] for r in rows], window)))
    got = Counter((r["doc_id"], (r["n_words"], r["n_removed"], r["kept"])) for r in substrings.remove_repeats(odd_docs, window=window).collect())
    assert got == expected
    assert any(0 < n_removed < n_words for _, (n_words, n_removed, _) in got)


def test_empty_table(odd_docs):
    assert substrings.remove_repeats(odd_docs.limit(0)).count() == 0


def test_long_texts_reach_python_in_short_batches(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, used = spark.conf.get(name), []
    original = substrings.repeated_windows

    def watched(*args):
        used.append(int(spark.conf.get(name)))
        return original(*args)

    monkeypatch.setattr(substrings, "repeated_windows", watched)
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    assert substrings.remove_repeats(docs).count() == 50
    assert used and max(used) <= 500 and spark.conf.get(name) == before

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    with short_batches(spark, rows=7):
        assert max(r.n for r in spark.range(0, 50, 1, 1).mapInArrow(sizes, "n long").collect()) == 7


def test_texts_that_keep_all_words_pass_one_python_step(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    plan = substrings.remove_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    joined, kept = plan.rsplit("parquet", 1)  # the places of removed words are the last table read
    assert "ArrowEvalPython" in joined and "ArrowEvalPython" not in kept


def test_one_copy_of_each_text_is_chosen_without_a_join(spark, monkeypatch):
    plans = []
    original = substrings.repeated_windows

    def watched(texts, *args):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return original(texts, *args)

    monkeypatch.setattr(substrings, "repeated_windows", watched)
    texts = ["a b c d e", "a b c d e", "x a b c y z", "p q r s", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(substrings.remove_repeats(docs, window=3).collect())
    assert [tuple(r)[1:] for r in got] == plain_removal(texts, 3)
    assert len(plans) == 1 and "Join" not in plans[0]
