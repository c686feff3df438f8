"""Payload validation, the current version per key, and payload parsing on made-up bodies."""

from __future__ import annotations

import datetime as dt
from genefold.sources.payloads import latest_payloads
from genefold.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def payloads(spark, rows):
    full = [(i + 1, s, g, r, T0 + dt.timedelta(minutes=m), b) for i, (s, g, r, m, b) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["raw_payloads"])


def test_equal_clocks_tie_on_payload_id(spark):
    rows = [("go", "G1", "GO_1", 0, '{"results": []}'), ("go", "G1", "GO_1", 0, "")]
    cur = latest_payloads(payloads(spark, rows)).first()
    assert cur.payload_id == 2 and cur.versions == 2
