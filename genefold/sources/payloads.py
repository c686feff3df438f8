"""Landed service payloads: validation, current version per key, and typed parsing.

Payload bodies are pretty-printed JSON text.  Validation and parsing run
inside the JVM (``json_object_keys`` / ``from_json``), so no body is ever
handed to Python.  Every payload schema keeps numeric leaves as text and casts
with ``try_cast``, because services write numbers both bare and quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["source", "gene_key", "record_key"]

ENSEMBL_GENE_SCHEMA = (
    "id STRING, display_name STRING, species STRING, description STRING, biotype STRING, "
    "seq_region_name STRING, strand STRING, start STRING, `end` STRING"
)
GENE_SUMMARY_SCHEMA = (
    "NomenclatureSymbol STRING, Organism STRUCT<ScientificName: STRING, TaxID: STRING>, "
    "GenomicInfo ARRAY<STRUCT<ChrLoc: STRING, ChrStart: STRING, ChrStop: STRING>>, "
    "GeneWeight STRING, Summary STRING"
)
# The same record as served by the JSON summary endpoint: every key lower-case.
GENE_SUMMARY_SCHEMA_LOWER = (
    "nomenclaturesymbol STRING, organism STRUCT<scientificname: STRING, taxid: STRING>, "
    "genomicinfo ARRAY<STRUCT<chrloc: STRING, chrstart: STRING, chrstop: STRING>>, "
    "geneweight STRING, summary STRING"
)
DOMAIN_SEARCH_SCHEMA = (
    "results ARRAY<STRUCT<metadata: STRUCT<accession: STRING, name: STRING, type: STRING, "
    "go_terms: ARRAY<STRUCT<identifier: STRING>>>>>"
)
TERM_SEARCH_SCHEMA = (
    "results ARRAY<STRUCT<id: STRING, name: STRING, aspect: STRING, definition: STRUCT<text: STRING>>>"
)


def is_blank(body: Column | str = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return b.isNull() | (F.regexp_replace(b, r"\s", "") == "")


# Strict JSON for validation: no single quotes, NaN/Infinity or raw control characters in strings.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false"}


def is_json_object(body: Column | str = "body") -> Column:
    """True when the text is exactly one JSON object (``{}`` included); never null.

    The body is parsed as the first element of a JSON array closed by a
    sentinel element, ``[<body>,0]``.  The parser stops at the end of the
    outer array, so text after the object (a second object, a stray brace or
    bracket) either makes the array malformed or keeps the sentinel from being
    its second and last element.  The trimmed body must also start with
    ``{`` and end with ``}``, which rules out strings, arrays and scalars.
    """
    b = F.col(body) if isinstance(body, str) else body
    trimmed = F.regexp_replace(b, r"^\s+|\s+$", "")
    wrapped = F.from_json(F.concat(F.lit("["), b, F.lit(",0]")), "ARRAY<STRING>", STRICT_JSON)
    one_value = (F.size(wrapped) == 2) & (F.get(wrapped, 1) == "0")
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & one_value, F.lit(False))


def payload_status(body: Column | str = "body") -> Column:
    """``empty`` (null or white space), ``object`` (one JSON object) or ``unreadable``."""
    return F.when(is_blank(body), "empty").when(is_json_object(body), "object").otherwise("unreadable")


def has_error_key(body: Column | str = "body") -> Column:
    """True for a JSON object with a top-level ``error`` key; never null."""
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce(is_json_object(b) & F.array_contains(F.json_object_keys(b), "error"), F.lit(False))


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``status`` and ``has_error`` to each payload row."""
    status = payload_status("body")
    return payloads.withColumn("status", status).withColumn(
        "has_error", (F.col("status") == "object") & has_error_key("body")
    )


def usable(allow_blank: bool = True) -> Column:
    """Rows that may become the current version: objects without an error key, and optionally blank bodies."""
    good_object = is_json_object("body") & ~has_error_key("body")
    return (is_blank("body") | good_object) if allow_blank else good_object


def latest_payloads(
    payloads: DataFrame,
    keys: list[str] | None = None,
    allow_blank: bool = True,
    source: str | None = None,
) -> DataFrame:
    """The current payload per key: the usable row with the greatest (fetched_at, payload_id).

    One grouped aggregation: ``max`` over a ``(fetched_at, payload_id, body)``
    struct of usable rows picks the winner and ``count(*)`` counts every version,
    with partial aggregation before the shuffle, so a key with many refetches
    is reduced map-side.  Late rows (older clocks arriving later) cannot win.
    """
    keys = keys or KEY_COLUMNS
    rows = payloads if source is None else payloads.where(F.col("source") == source)
    winner = F.max(F.when(usable(allow_blank), F.struct("fetched_at", "payload_id", "body")))
    current = rows.groupBy(*keys).agg(winner.alias("cur"), F.count(F.lit(1)).alias("versions"))
    return current.where(F.col("cur").isNotNull()).select(
        *keys,
        F.col("cur.payload_id").alias("payload_id"),
        F.col("cur.fetched_at").alias("fetched_at"),
        F.col("cur.body").alias("body"),
        "versions",
    )


def ranked_ids(body: Column | str, path: str, key: Column | str) -> Column:
    """Generator: ``(key, rank, id)`` rows from a response's id list at JSON ``path``, rank from 1.

    For ``path='linksets[0].linksetdbs[0].links'`` only the first link set
    counts.  Use as ``df.select(F.inline(ranked_ids(...)))``.
    """
    b = F.col(body) if isinstance(body, str) else body
    k = F.col(key) if isinstance(key, str) else key
    ids = F.from_json(F.get_json_object(b, f"$.{path}"), "ARRAY<STRING>")
    return F.transform(ids, lambda x, i: F.struct(k.alias("key"), (i + 1).alias("rank"), x.alias("id")))


def json_records(body: Column | str, schema: str) -> Column:
    """Generator: the rows of a JSON array of flat records, typed by ``schema`` (a struct DDL).

    Use as ``df.select(..., F.inline_outer(json_records(...)))``; text that is
    not such an array gives no rows.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, f"ARRAY<STRUCT<{schema}>>")
