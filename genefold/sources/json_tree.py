"""Payload archives as JSON file trees: ``<root>/<source>/<gene>/<record>.json``.

Acquisition tools often land one pretty-printed document per file, with the
keys in the path.  ``read_payload_tree`` turns such a tree into rows of the
``raw_payloads`` shape (keys from ``_metadata.file_path``, body as the whole
file text), so validation, the current-version merge and parsing are the same
jobs as for the landed table.  Flat trees (``<source>/<gene>.json``) use the
gene as record key.  Files that are not ``.json`` are ignored, and so are
zero-byte files: file scans never emit a zero-length file, so an empty
document is skipped, while a blank (white-space) one is kept and validates as
``empty``.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_NESTED = r"/([^/]+)/([^/]+)/([^/]+)\.json$"
_FLAT = r"/([^/]+)/([^/]+)\.json$"


def read_payload_tree(spark: SparkSession, root: str, nested_sources: list[str] | None = None) -> DataFrame:
    """Every ``.json`` file under ``root`` as one row: source, gene_key, record_key, fetched_at, body.

    ``fetched_at`` is the file's modification time; ``payload_id`` is a
    stable hash of the path and that time, so re-reading the same tree gives
    the same ids (and a merge of it is a no-op).  ``nested_sources`` lists the
    sources stored as ``<gene>/<record>.json``; the others are ``<gene>.json``.
    """
    nested = set(nested_sources or [])
    # binaryFile gives one row per file, zero-byte files included, with its path and clock.
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json").load(root)
        .select(F.col("content").cast("string").alias("body"), F.col("path"),
                F.col("modificationTime").alias("mtime"))
    )
    # Both paths without scheme and host; only the exact root is cut off, wherever its name occurs again.
    base = re.sub(_SCHEME, "", root).rstrip("/")
    base = base if base.startswith("/") or base != root.rstrip("/") else os.path.abspath(base)
    path = F.regexp_replace("path", _SCHEME, "")
    rel = F.when(F.startswith(path, F.lit(base + "/")), F.substring(path, len(base) + 1, F.length(path))).otherwise(path)
    src_nested = F.regexp_extract(rel, "^" + _NESTED[:-1] + "$", 1)
    src_flat = F.regexp_extract(rel, "^" + _FLAT[:-1] + "$", 1)
    is_nested = F.regexp_extract(rel, "^" + _NESTED[:-1] + "$", 1).isin(list(nested)) if nested else F.lit(False)
    source = F.when(is_nested, src_nested).otherwise(src_flat)
    gene = F.when(is_nested, F.regexp_extract(rel, "^" + _NESTED[:-1] + "$", 2)).otherwise(
        F.regexp_extract(rel, "^" + _FLAT[:-1] + "$", 2))
    record = F.when(is_nested, F.regexp_extract(rel, "^" + _NESTED[:-1] + "$", 3)).otherwise(gene)
    rows = files.select(
        F.xxhash64("path", "mtime").alias("payload_id"), source.alias("source"), gene.alias("gene_key"),
        record.alias("record_key"), F.col("mtime").alias("fetched_at"), "body",
    )
    # A file that lies at another depth has no keys: it stays, with empty ones, for the caller to reject.
    return rows


def write_payload_tree(payloads: DataFrame, path: str) -> None:
    """Archive payload rows by source as JSON lines, keys kept as columns (not one file per key)."""
    payloads.write.mode("overwrite").partitionBy("source").json(path)
