"""Typed access to the landed tables.

Each table is read from ``<folder>/<name>.parquet`` with an explicit schema, so
a file that drifts fails loudly instead of silently changing types, and the
scan only reads the columns and row groups a plan asks for (column pruning and
filter pushdown reach the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "gene_requests": "request_id BIGINT, run_id BIGINT, pos INT, requested_id STRING, requested_at TIMESTAMP",
    "gene_catalog": (
        "ensembl_id STRING, gene_symbol STRING, organism STRING, description STRING, gene_type STRING, "
        "chromosome STRING, strand INT, start BIGINT, `end` BIGINT, dataset STRING, canonical_transcript STRING"
    ),
    "raw_payloads": (
        "payload_id BIGINT, source STRING, gene_key STRING, record_key STRING, fetched_at TIMESTAMP, body STRING"
    ),
    "protein_catalog": (
        "uniprot_id STRING, gene_symbol STRING, organism STRING, transcript_id STRING, is_canonical BOOLEAN, "
        "entry_type STRING, rank INT"
    ),
    "term_links": (
        "dataset STRING, ensembl_id STRING, go_id STRING, evidence_code STRING, reference STRING, assigned_by STRING"
    ),
    "term_catalog": "go_id STRING, go_name STRING, go_aspect STRING, go_definition STRING",
    "summary_catalog": (
        "entrez_id STRING, gene_symbol STRING, organism STRING, taxon_id STRING, chromosome STRING, start BIGINT, "
        "`end` BIGINT, weight BIGINT, summary STRING, rank INT"
    ),
    "paper_links": "entrez_id STRING, pubmed_id STRING, rank INT",
    "papers": "pubmed_id STRING, doi STRING, publication_date STRING, author_list ARRAY<STRING>",
    "expression_samples": "sample_id STRING, experiment_id STRING, pos INT, cell STRING, dex STRING",
    "expression_counts": "gene_id STRING, sample_id STRING, read_count BIGINT",
    "interactions": (
        "interaction_id BIGINT, gene_a STRING, gene_b STRING, experimental_system STRING, throughput STRING"
    ),
}


#: Rows of a tightly packed table that one task groups.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows``, which come from ``table``, dealt out by ``keys`` to a task for every ``ROWS_PER_TASK`` rows of the table.

    A few megabytes of a packed file can hold millions of rows.  Grouped by the
    task that reads them, they would take gigabytes of its memory.  The table's
    rows are counted from the footers of its files.
    """
    n = table.count()
    if n <= ROWS_PER_TASK:
        return rows
    return rows.repartition(max(-(-n // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism), *keys)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The path of a landed table for a streaming read.

    A file stream wants a folder or a pattern; this pattern matches only the
    table itself, be it one file or a folder of part files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The landed tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
