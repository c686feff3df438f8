"""Surrogates keep type and form, never meet, and stay the same for one entity. All personal data here is made up."""

from __future__ import annotations

import re

import pytest

from genefold.llm import surrogates

FAKES = [
    "Write to jane.roe42@example.com or call (555) 010-4477, card 4000 1234 5678 9010.", "jane.roe42@example.com again, from 192.0.2.44, SSN 078-05-1120",
    "Mrs. Jane Roe met Mr Roe. Frau Müller sah Herr Jonas Braun. Госпожа Анна Иванова и Господин Петров; Κύριος Νίκος Παππάς", "+49 555 0104477 and 555-010-4477 and 555.010.4477",
]


@pytest.fixture(scope="module")
def private_docs(spark, odd_docs):
    more = [(100 + i, t, "web", len(t), "k", 0, [0], "r") for i, t in enumerate([*FAKES, FAKES[0]])]
    return odd_docs.union(spark.createDataFrame(more, odd_docs.schema))


def test_replacements(private_docs):
    out = surrogates.replace_entities(private_docs, "a key made up for the test")
    assert out.columns == [*private_docs.columns, "n_entities"]
    rows = out.collect()
    assert len(rows) == private_docs.count()
    before = {r["doc_id"]: r["text"] for r in private_docs.collect()}
    found: dict[str, str] = {}
    for r in rows:
        old = before[r["doc_id"]]
        if not r["n_entities"]:
            assert r["text"] == old
            continue
        olds, news = re.findall(r"[\w.+]+@[\w.-]+\w|\d[\d.-]+\d", old), re.findall(r"[\w.+]+@[\w.-]+\w|\d[\d.-]+\d", r["text"])
        if r["doc_id"] in (101, 103):
            assert len(olds) == len(news)
            for a, b in zip(olds, news):
                assert a != b and found.setdefault(a, b) == b
                assert "@" in a or re.sub(r"\d+", "0", a) == re.sub(r"\d+", "0", b)
    text = {r["doc_id"]: r["text"] for r in rows}
    assert "jane" not in text[100] and "4477" not in text[100] and "9010" not in text[100]
    assert re.findall(r"\S+@\S+\w", text[100])[0] == re.findall(r"\S+@\S+\w", text[101])[0]
    assert text[100] == text[104]
    assert re.search(r"Mrs\. [A-Z]\w+a [A-Z]\w+ met Mr [A-Z]\w+\.", text[102]), text[102]
    assert re.search(r"Госпожа [А-Я]\w+ [А-Я]\w+ и Господин [А-Я]\w+; Κύριος [Α-ΩΆ-Ώ]\w+ [Α-Ω]\w+", text[102]), text[102]


def test_spellings_of_one_entity(spark):
    """The people, numbers and addresses are made up."""
    texts = ["Mr. John Smith came. Mr. Smith and Mr Smith left; John Smith, Smith and John stayed. John Smith@example.com",
             "4000 1234 5678 9010 or 4000123456789010, (555) 010-4477 or 555.010.4477, Jo@Example.com or jo@example.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    people, others = [r["text"] for r in surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()]
    first, last = re.match(r"Mr\. (\w+) (\w+) came", people).groups()
    assert people.startswith(f"Mr. {first} {last} came. Mr. {last} and Mr {last} left; {first} {last}, {last} and {first} stayed. {first} "), people
    assert "John" not in people and "Smith" not in people and people.endswith(".example.net")
    card, card_again, phone, phone_again, mail, mail_again = re.split(" or |, ", others)
    assert card.replace(" ", "") == card_again != "4000123456789010"
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", phone_again) != "5550104477"
    assert mail == mail_again


def test_surrogates_never_meet(spark):
    """Short numbers leave few surrogates, so many entities draw the same one at first."""
    entities = spark.createDataFrame([(f"10.0.{i // 250}.{i % 250}",) for i in range(2000)] + [(f"555-010-{i:04}",) for i in range(3000)], "value string")
    attempts = surrogates.repeated_draws(entities, "k")
    made = entities.join(attempts, "value", "left").selectExpr("value", "coalesce(attempt, 0) AS attempt")
    rows = made.select("value", surrogates.surrogate(made["value"], "k", made["attempt"]).alias("made")).collect()
    assert len({r["made"] for r in rows}) == len(rows)
    assert not {r["made"] for r in rows} & {r["value"] for r in rows}


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()]


def test_people_stay_apart(spark):
    """Made-up people who share a last name, more of them than there are common first names."""
    firsts = "John James Peter Simon Henry Frank Jack Louis Ralph Steve Tony Walter Kevin Brian Scott Roger Keith Bruce Terry Craig".split()
    got = replaced(spark, [f"Mr. {first} Smith." for first in firsts])
    assert len(set(got)) == len(firsts)
    assert len({re.match(r"Mr\. [A-Z][a-z]+ ([A-Z][a-z]+)\.$", g).group(1) for g in got}) == 1
    assert not any(first in g or "Smith" in g for first in firsts for g in got)


def test_names_of_all_forms(spark):
    """The people and the account are made up."""
    got = replaced(spark, ["Dr. Clara Roe, Mr. O'Brien and Mr. Smith-Jones met Prof. Dr. Ida Lund. Smith-Jones left.", "Pay GB33 BUKB 2020 1555 5555 55 now."])
    form = r"Dr\. [A-Z]\w+a [A-Z]\w+, Mr\. O'[A-Z]\w+ and Mr\. ([A-Z]\w+-[A-Z]\w+) met Prof\. Dr\. [A-Z]\w+a [A-Z]\w+\. \1 left\."
    assert re.fullmatch(form, got[0]), got[0]
    assert not re.search("Clara R|Roe|Brien|Smith|Jones|Ida|Lund", got[0])
    assert re.fullmatch(r"Pay GB\d\d BUKB \d{4} \d{4} \d{4} \d\d now\.", got[1]) and "2020 1555" not in got[1]


def test_long_runs(spark):
    """Runs that made-up texts repeat thousands of times."""
    texts = ["a@b" + ".c" * 20_000, "Mr. Smith" + " Smith" * 20_000, "1.2." * 20_000, "Mr. " * 20_000, "AB12" * 20_000, "a-" * 20_000 + "@b.c"]
    got = replaced(spark, texts)
    assert "Smith" not in got[1] and got[1].count(" ") == texts[1].count(" ")
    assert not got[0].startswith("a@b.c")


def test_empty_table(odd_docs):
    assert surrogates.replace_entities(odd_docs.limit(0), "k").count() == 0
