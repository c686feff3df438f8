"""How landed annotation changed over time: versions of a gene's attributes, and runs that are out of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genefold.functions.text import is_gene_id
from genefold.plans.payloads import gene_attributes
from genefold.plans.requests import run_keys
from genefold.sources.payloads import KEY_COLUMNS, usable
from genefold.sources.tables import Tables

ATTRIBUTES = ["gene_symbol", "organism", "description", "gene_type", "chromosome", "strand", "start", "end"]


def fold_runs(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """Neighbouring rows of one key with equal ``values`` as one row, numbered from 1.

    Rows come in the order of ``at`` (fetched_at, payload_id) and carry
    ``payloads``, which add up.  Nulls equal nulls; a value that returns later
    makes a new row.
    """
    order = Window.partitionBy(*keys).orderBy("at")
    changed = rows.withColumn("_new", (~F.lag("values").over(order).eqNullSafe(F.col("values"))).cast("int"))
    numbered = changed.withColumn(number, F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, number).agg(
        F.min("at").alias("at"), F.sum("payloads").alias("payloads"), F.first("values").alias("values"))


def attribute_versions(payloads: DataFrame) -> DataFrame:
    """One row per version of each gene's attributes, with the span in which it was current.

    The rows of one gene and day are folded first.  So a gene that was fetched
    very often leaves only its changes, and one row a day, for the pass over
    its whole history.
    """
    good = payloads.where((F.col("source") == "ensembl") & usable(False))
    rows = gene_attributes(good, "gene_key", "fetched_at", "payload_id").select(
        "gene_key", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "payload_id").alias("at"),
        F.lit(1).alias("payloads"), F.struct(*ATTRIBUTES).alias("values"))
    by_day = fold_runs(rows, ["gene_key", "day"], "part")
    versions = fold_runs(by_day, ["gene_key"], "version")
    start = F.col("at.fetched_at")
    return versions.select(
        "gene_key", F.col("version").cast("int").alias("version"), start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("gene_key").orderBy("version")).alias("valid_to"), "payloads", "values.*")


def outdated_spans(payloads: DataFrame) -> DataFrame:
    """The spans of time in which a key's current payload was missing or had another body than today.

    A span starts at ``then_at`` (null: before the first payload) and ends just
    before ``until``.  Bodies are compared by digest, so none is shuffled.
    """
    body = F.struct("payload_id", F.sha2("body", 256).alias("digest"))
    versions = payloads.where(usable(True)).groupBy(*KEY_COLUMNS, "fetched_at").agg(F.max(body).alias("body"))
    key = Window.partitionBy(*KEY_COLUMNS)
    order = key.orderBy("fetched_at")
    placed = versions.select(
        *KEY_COLUMNS, "fetched_at", F.col("body.digest").alias("digest"),
        F.max(F.struct("fetched_at", "body.digest")).over(key).alias("now"),
        F.lag("fetched_at").over(order).alias("before"), F.lead("fetched_at").over(order).alias("until"))
    changed = placed.where(~F.col("digest").eqNullSafe(F.col("now.digest"))).select(
        *KEY_COLUMNS, F.lit("changed").alias("change"), F.col("fetched_at").alias("then_at"), F.col("now.fetched_at").alias("now_at"), "until")
    added = placed.where(F.col("before").isNull()).select(
        *KEY_COLUMNS, F.lit("added"), F.lit(None).cast("timestamp"), "now.fetched_at", "fetched_at")
    return changed.union(added)


def annotation_changes(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Payloads of each run's genes that were added or got another body after the run's last request.

    Runs only meet the spans in which a key was out of date, of which one at
    most holds a run's time.
    """
    times = requests.groupBy("run_id").agg(F.max("requested_at").alias("asked_at"))
    genes = run_keys(requests).where(is_gene_id("ensembl_id")).select("run_id", "ensembl_id").join(times, "run_id")
    spans = outdated_spans(payloads)
    within = (F.col("asked_at") < F.col("until")) & (F.col("then_at").isNull() | (F.col("then_at") <= F.col("asked_at")))
    return genes.join(spans, (genes.ensembl_id == spans.gene_key) & within).select(
        "run_id", "ensembl_id", "source", "record_key", "change", "then_at", "now_at")


def run_annotation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What was added to or changed in the annotation of each run's genes since the run was requested."""
    t = Tables(spark, folder)
    return annotation_changes(t.gene_requests, t.raw_payloads)


def gene_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each gene's landed attributes, from when until when it was current."""
    return attribute_versions(Tables(spark, folder).raw_payloads)
