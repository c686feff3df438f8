"""The fetch backlog: lookups with only failed answers, with blank ones, and with none."""

from __future__ import annotations

import datetime

from genefold.plans.backlog import fetch_backlog

T = [datetime.datetime(2024, 1, d) for d in range(1, 6)]


def test_only_usable_payloads_answer_a_lookup(spark):
    lookups = spark.createDataFrame(
        [("go", "g", k) for k in ("error", "blank", "braces", "none", "later", "cut")], "source string, gene_key string, record_key string")
    payloads = spark.createDataFrame([
        ("go", "g", "error", T[0], '{"error": "x"}'), ("go", "g", "error", T[2], "[1]"), ("go", "g", "error", T[1], '{"error": null}'),
        ("go", "g", "blank", T[0], " \n"), ("go", "g", "braces", T[0], "{}"), ("go", "g", "later", T[4], '{"error": 1}'),
        ("go", "g", "later", T[0], '{"results": []}'), ("go", "g", "cut", T[3], '{"results"'), ("go", "G", "none", T[0], "{}"),
        ("interpro", "g", "none", T[0], "{}"),
    ], "source string, gene_key string, record_key string, fetched_at timestamp, body string")
    got = {r.record_key: (r.failed, r.last_failed_at) for r in fetch_backlog(lookups, payloads).collect()}
    assert got == {"error": (3, T[2]), "none": (0, None), "cut": (1, T[3])}


def test_no_body_is_shuffled(spark, data_dir):
    from genefold.plans.backlog import run_fetch_backlog

    plan = run_fetch_backlog(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "body" in plan
    for line in plan.splitlines():
        if "HashAggregate" in line or "Join" in line:
            assert "body" not in line
