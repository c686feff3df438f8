"""Versions of a gene's attributes, and runs out of date: returning values, equal times, any order of arrival."""

from __future__ import annotations

import datetime
import json
import random

from genefold.plans.history import annotation_changes, attribute_versions

SCHEMA = "payload_id long, source string, gene_key string, record_key string, fetched_at timestamp, body string"


def at(hours: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hours)


def payload(i: int, gene: str, hours: int, **body) -> tuple:
    return (i, "ensembl", gene, gene, at(hours), json.dumps(body))


def test_returning_values_and_equal_times(spark):
    rows = [
        payload(1, "g", 0, display_name="A"), payload(2, "g", 1, display_name="A"), payload(3, "g", 30, display_name="A"),
        payload(4, "g", 31, display_name="B"), payload(5, "g", 31, display_name="A"), payload(6, "g", 60, display_name=None),
        payload(7, "g", 61), payload(8, "g", 62, error="gone"), (9, "ensembl", "g", "g", at(63), "{cut"), (10, "ensembl", "g", "g", at(64), " "),
        (11, "go", "g", "g", at(65), "{}"),
    ]
    random.Random(1).shuffle(rows)
    got = attribute_versions(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("version").collect()
    assert [(r.version, r.gene_symbol, r.valid_from, r.valid_to, r.payloads) for r in got] == [
        (1, "A", at(0), at(31), 3), (2, "B", at(31), at(31), 1), (3, "A", at(31), at(60), 1), (4, None, at(60), None, 2)]


def test_spans_leave_no_gaps(spark):
    pick = random.Random(2)
    rows = [payload(i, pick.choice("xyz"), pick.randrange(200), display_name=pick.choice("AB"), start=pick.choice(["1", "2", "?"]))
            for i in range(300)]
    got = attribute_versions(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("gene_key", "version").collect()
    for gene in "xyz":
        own = [r for r in got if r.gene_key == gene]
        landed = sorted((r for r in rows if r[2] == gene), key=lambda r: (r[4], r[0]))
        read = [tuple(json.loads(r[5]).values()) for r in landed]
        assert len(own) == 1 + sum((a[0], a[1].strip("?")) != (b[0], b[1].strip("?")) for a, b in zip(read, read[1:]))
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
        assert own[0].valid_from == landed[0][4] and sum(r.payloads for r in own) == len(landed)


def test_changes_since_a_run(spark):
    gene = "ENSG00000000001"

    def landed(i: int, record: str, hours: int, body: str) -> tuple:
        return (i, "go", gene, record, at(hours), body)

    rows = [
        landed(1, "back", 0, "{}"), landed(2, "back", 10, '{"a": 1}'), landed(3, "back", 20, "{}"), landed(4, "late", 10, "{}"),
        landed(5, "same", 0, "{}"), landed(6, "same", 30, "{}"), landed(7, "tie", 10, "{}"), landed(8, "tie", 10, '{"b": 1}'),
        landed(9, "failed", 0, "{}"), landed(10, "failed", 40, '{"error": "gone"}'), landed(11, "tie", 25, "{}")]
    # The last row of run 2 sets its time, though its id is not a gene's.
    requests = [(1, 1, gene, at(5)), (1, 2, gene.lower(), at(5)), (2, 1, gene, at(1)), (2, 2, "?", at(10)), (3, 1, gene, at(50)),
                (4, 1, "ENSG00000000002", at(5))]
    random.Random(3).shuffle(rows)
    got = annotation_changes(
        spark.createDataFrame(requests, "run_id long, pos int, requested_id string, requested_at timestamp"),
        spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.run_id, r.record_key, r.change, r.then_at, r.now_at) for r in got) == [
        (1, "late", "added", None, at(10)), (1, "tie", "added", None, at(25)),
        (2, "back", "changed", at(10), at(20)), (2, "tie", "changed", at(10), at(25))]
