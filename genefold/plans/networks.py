"""How the genes of a run hang together by reported interactions, and which other genes they point to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.functions.statistics import hypergeometric_tail
from genefold.functions.text import is_gene_id
from genefold.operators.components import connected_components
from genefold.plans.enrichment import adjusted_p_values
from genefold.plans.requests import run_keys
from genefold.sources.sinks import stored_result
from genefold.sources.tables import Tables


def links_within_runs(genes: DataFrame, interactions: DataFrame) -> DataFrame:
    """Distinct pairs (low < high) of different genes that interact and that one run holds both.

    Each pair is looked up from its end that fewer runs hold, so a gene which
    most runs request is not multiplied by its many partners.
    """
    runs = genes.groupBy("ensembl_id").agg(F.count("*").alias("runs"))
    pairs = interactions.where("gene_a <> gene_b").select(
        F.least("gene_a", "gene_b").alias("low"), F.greatest("gene_a", "gene_b").alias("high")).distinct()
    sized = pairs.join(runs.toDF("low", "low_runs"), "low").join(runs.toDF("high", "high_runs"), "high")
    rarer = F.when(F.col("low_runs") <= F.col("high_runs"), F.col("low")).otherwise(F.col("high"))
    placed = sized.select("low", "high", rarer.alias("ensembl_id")).join(genes.select("run_id", "ensembl_id"), "ensembl_id")
    other = F.when(F.col("ensembl_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    asked = placed.select("run_id", "low", "high", other.alias("ensembl_id"))
    return asked.join(genes.select("run_id", "ensembl_id"), ["run_id", "ensembl_id"], "left_semi").select("run_id", "low", "high")


def interaction_groups(genes: DataFrame, interactions: DataFrame) -> DataFrame:
    """The group of each run's gene: its smallest gene id, its size, and the gene's direct partners.

    ``genes`` holds distinct (run_id, ensembl_id).  Genes are grouped as nodes
    (run, gene), so all runs are solved together and stay independent.
    """
    links = links_within_runs(genes, interactions)
    ends = links.select("run_id", F.col("low").alias("ensembl_id")).union(links.select("run_id", "high"))
    partners = ends.groupBy("run_id", "ensembl_id").agg(F.count("*").alias("partners"))
    nodes = links.select(F.struct("run_id", F.col("low").alias("gene")).alias("a"), F.struct("run_id", F.col("high").alias("gene")).alias("b"))
    found = connected_components(nodes, "a", "b").select(
        F.col("node.run_id").alias("run_id"), F.col("node.gene").alias("ensembl_id"), F.col("component.gene").alias("group_id"))
    sizes = found.groupBy("run_id", "group_id").agg(F.count("*").alias("group_size"))
    grouped = found.join(sizes, ["run_id", "group_id"]).join(partners, ["run_id", "ensembl_id"])
    return genes.select("run_id", "ensembl_id").join(grouped, ["run_id", "ensembl_id"], "left").select(
        "run_id", "ensembl_id", F.coalesce("group_id", "ensembl_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"))


def run_interaction_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of each run's valid genes that reported interactions connect."""
    t = Tables(spark, folder)
    return interaction_groups(run_keys(t.gene_requests).where(is_gene_id("ensembl_id")), t.interactions)


def linking_genes(genes: DataFrame, interactions: DataFrame) -> DataFrame:
    """Genes outside a run with partners in it, and how likely chance alone gives them that many.

    ``genes`` holds distinct (run_id, ensembl_id).  Probabilities are computed
    once per distinct set of counts, which many genes share.
    """
    ends = interactions.where("gene_a <> gene_b").select(
        F.explode(F.array(F.struct("gene_a", "gene_b"), F.struct(F.col("gene_b").alias("gene_a"), F.col("gene_a").alias("gene_b")))).alias("link"))
    links = stored_result(ends.select(F.col("link.gene_a").alias("ensembl_id"), F.col("link.gene_b").alias("partner")).distinct(), "partners")
    degrees = stored_result(links.groupBy("ensembl_id").agg(F.count("*").alias("partners")), "partner_counts")
    asked = genes.select("run_id", "ensembl_id")
    sizes = asked.join(degrees, "ensembl_id", "left_semi").groupBy("run_id").agg(F.count("*").alias("run_genes"))
    reached = asked.join(links, "ensembl_id").groupBy("run_id", F.col("partner").alias("ensembl_id")).agg(F.count("*").alias("run_partners"))
    outside = reached.join(asked, ["run_id", "ensembl_id"], "left_anti")
    total = F.lit(degrees.count()).cast("bigint")
    tests = stored_result(outside.join(sizes, "run_id").join(degrees, "ensembl_id").withColumn("others", total - 1), "linking_genes")
    counts = ["others", "run_genes", "partners", "run_partners"]
    known = tests.select(*counts).distinct().withColumn("p_value", hypergeometric_tail(*counts))
    return adjusted_p_values(tests.join(known, counts), ["run_id"], "p_value", "p_adjusted").select(
        "run_id", "ensembl_id", "run_partners", "run_genes", "partners", total.alias("network_genes"), "p_value", "p_adjusted")


def run_linking_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Genes that a run left out but that interact with more of its genes than chance explains."""
    t = Tables(spark, folder)
    return linking_genes(run_keys(t.gene_requests).where(is_gene_id("ensembl_id")), t.interactions)
