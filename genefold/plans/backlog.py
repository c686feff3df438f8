"""What the annotation services must still be asked for the requested genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.functions.text import file_safe_id, is_gene_id
from genefold.plans.catalog import last_protein_hits, matched_summaries
from genefold.plans.requests import requested_ids
from genefold.sources.payloads import KEY_COLUMNS, usable
from genefold.sources.tables import Tables, spread


def needed_lookups(ids: DataFrame, catalog: DataFrame, proteins: DataFrame, summaries: DataFrame, term_links: DataFrame) -> DataFrame:
    """Distinct (source, gene_key, record_key) that annotating the genes ``ids`` takes.

    Every gene needs its own record.  A gene of the catalog also needs the
    domains of its protein, its summary records and its GO terms.
    """
    known = catalog.join(ids, "ensembl_id", "left_semi")
    links = term_links.where("go_id <> ''").select("ensembl_id", "dataset", "go_id")
    terms = links.join(known.select("ensembl_id", "dataset"), ["ensembl_id", "dataset"]).select("ensembl_id", "go_id").distinct()

    def lookups(source: str, rows: DataFrame, record) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col("ensembl_id").alias("gene_key"), record.alias("record_key"))

    own = lookups("ensembl", ids, F.col("ensembl_id"))
    domains = lookups("interpro", last_protein_hits(known, proteins), F.col("uniprot_id"))
    records = lookups("ncbi_gene", matched_summaries(known, summaries, fields=[]), F.col("entrez_id"))
    return own.union(domains).union(records).union(lookups("go", terms, file_safe_id("go_id")))


def fetch_backlog(lookups: DataFrame, payloads: DataFrame) -> DataFrame:
    """The lookups without a usable payload, with the number and the last time of failed answers.

    Bodies are judged where they are read; only keys, a flag and times are shuffled.
    """
    landed = payloads.select(*KEY_COLUMNS, "fetched_at", usable(True).alias("good")).groupBy(*KEY_COLUMNS).agg(
        F.max("good").alias("good"), F.count("*").alias("failed"), F.max("fetched_at").alias("last_failed_at"))
    asked = lookups.join(landed, KEY_COLUMNS, "left").where(~F.coalesce("good", F.lit(False)))
    return asked.select(*KEY_COLUMNS, F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"), "last_failed_at")


def run_fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup that the requested genes need and no usable payload answers yet."""
    t = Tables(spark, folder)
    ids = requested_ids(t.gene_requests).where(is_gene_id("ensembl_id"))
    links = spread(t.term_links.join(ids, "ensembl_id", "left_semi"), t.term_links, "ensembl_id", "dataset")
    return fetch_backlog(needed_lookups(ids, t.gene_catalog, t.protein_catalog, t.summary_catalog, links), t.raw_payloads)
