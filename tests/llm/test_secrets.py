"""Secret spans against plain regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import re

import pytest

from genefold.llm import secrets

FAKES = [
    "password = hunter2hunter2 and PassWd:'short' token=abc", "API_KEY: \"Zm9vYmFyYmF6\" apikey=a+b/c_d.e=f-g",
    "AKIA" + "Z9" * 8, "AKIA" + "Z" * 15 + " AKIA" + "Q" * 40, "deadbeef" * 3 + " " + "0" * 23, "🙂é secret:\x20\x20=x secret = 1234567 🙂" + "a1" * 12,
    "token=" + "ab12" * 8, "-----BEGIN RSA PRIVATE KEY----- x", "ghp_" + "a1B2" * 9 + " xoxb-123456789012-abc", "passwordpassword=abcdef=ghi secretsecret",
]


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    assign = "(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = []
    for order, (kind, pattern, flags, group, least) in enumerate(
        [("assign", assign, re.I | re.A, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [(s, e, k) for s, _, e, k in sorted(found)]


@pytest.fixture(scope="module")
def leaky_docs(spark, odd_docs):
    more = [(100 + i, t, "web", len(t), "k", 0, [0], "r") for i, t in enumerate([*FAKES, FAKES[0]])]
    return odd_docs.union(spark.createDataFrame(more, odd_docs.schema))


def test_base_spans(leaky_docs):
    rows = secrets.find_secrets(leaky_docs).collect()
    assert len(rows) == leaky_docs.count()
    for r in rows:
        base = [(s["start"], s["end"], s["kind"]) for s in r["spans"] if s["order"] < 3]
        assert base == plain_spans(r["row"]["text"]), r["row"]["text"]
    kinds = {s["kind"] for r in rows for s in r["spans"]}
    assert {"assign", "access", "hex", "private_key", "code_host", "chat"} <= kinds


def test_index_queries_never_miss():
    """A text that matches a rule satisfies the trigram query derived from it."""
    for rule in secrets.RULES:
        query = secrets.trigram_query(rule.pattern)
        for text in FAKES:
            if re.search(rule.pattern, text):
                low = text.lower()
                assert all(any(all(t in low for t in option) for option in clause) for clause in query)
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("ab(cd|ef)x") == [[frozenset({"abc", "bcd", "cdx"}), frozenset({"abe", "bef", "efx"})]]


def test_redaction_leaves_no_secret(leaky_docs):
    clean = secrets.redact_secrets(leaky_docs)
    assert clean.columns == leaky_docs.columns
    before = {r["doc_id"]: r for r in leaky_docs.collect()}
    rows = clean.collect()
    assert len(rows) == leaky_docs.count()
    for r in rows:
        old = before[r["doc_id"]]["text"]
        if not plain_spans(old) and "PRIVATE" not in (old or "") and "ghp_" not in (old or ""):
            assert r["text"] == old
        else:
            assert "[secret]" in r["text"] and r["n_chars"] == len(r["text"])
    assert "hunter2" not in "".join(r["text"] or "" for r in rows)


def test_empty_table(odd_docs):
    assert secrets.find_secrets(odd_docs.limit(0)).count() == 0
