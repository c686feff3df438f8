"""What lies around a gene on its chromosome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genefold.sources.tables import Tables

#: Positions per stretch of a chromosome; most genes lie within one or two.
STRETCH = 1 << 17
CHROMOSOME = ["dataset", "chromosome"]


def _stretch(position: str) -> F.Column:
    return F.floor(F.col(position) / STRETCH)


def overlapping_genes(genes: DataFrame) -> DataFrame:
    """Every gene that shares a position with another, with the ids of all such genes in order.

    Of two overlapping genes one starts within the other, so each gene meets
    only those that start in a stretch it covers.  The pair then counts for both.
    """
    covering = genes.withColumn("stretch", F.explode(F.sequence(_stretch("low"), _stretch("high"))))
    starting = genes.select(*CHROMOSOME, _stretch("low").alias("stretch"), F.col("low").alias("at"), F.col("ensembl_id").alias("other"))
    later = (F.col("at") > F.col("low")) | ((F.col("at") == F.col("low")) & (F.col("other") > F.col("ensembl_id")))
    pairs = covering.join(starting, [*CHROMOSOME, "stretch"]).where(later & (F.col("at") <= F.col("high"))).select("ensembl_id", "other")
    both = pairs.union(pairs.select("other", "ensembl_id"))
    return both.groupBy("ensembl_id").agg(F.sort_array(F.collect_list("other")).alias("overlapping"))


def nearest_before(genes: DataFrame, start: F.Column, end: F.Column) -> DataFrame:
    """For each gene the one with the greatest ``end`` below its own ``start``, the smallest id among equals.

    ``near`` is null without one, else its ``end`` with the sign turned, and its
    ``id``.  Genes are compared within stretches; each stretch also knows the
    best gene of all earlier ones, so no task holds a whole chromosome.
    """
    none = F.lit(None).cast("struct<turned: bigint, id: string>")
    asking = genes.select(*CHROMOSOME, "ensembl_id", start.alias("at"), none.alias("gene"))
    ending = genes.select(*CHROMOSOME, F.lit(None).cast("string"), end, F.struct((-end).alias("turned"), F.col("ensembl_id").alias("id")))
    events = asking.union(ending).withColumn("stretch", _stretch("at"))
    earlier = Window.partitionBy(*CHROMOSOME).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*CHROMOSOME, "stretch").agg(F.min("gene").alias("best")).select(
        *CHROMOSOME, "stretch", F.min("best").over(earlier).alias("carried"))
    below = Window.partitionBy(*CHROMOSOME, "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("within", F.min("gene").over(below)).where(F.col("ensembl_id").isNotNull())
    return found.join(carried, [*CHROMOSOME, "stretch"]).select("ensembl_id", F.coalesce("within", "carried").alias("near"))


def neighbours(catalog: DataFrame) -> DataFrame:
    """Per catalog gene, the genes that overlap it and the nearest ones wholly before and after it."""
    genes = catalog.select("ensembl_id", *CHROMOSOME, F.least("start", "end").alias("low"), F.greatest("start", "end").alias("high"))
    low, high = F.col("low"), F.col("high")
    before = nearest_before(genes, low, high).withColumnRenamed("near", "previous")
    # Read from the other end, the next gene is the one before.
    after = nearest_before(genes, -high, -low).withColumnRenamed("near", "next")
    joined = genes.join(overlapping_genes(genes), "ensembl_id", "left").join(before, "ensembl_id", "left").join(after, "ensembl_id", "left")
    return joined.select(
        "ensembl_id", F.coalesce("overlapping", F.array().cast("array<string>")).alias("overlapping"),
        F.col("previous.id").alias("previous_id"), (low + F.col("previous.turned") - 1).alias("previous_gap"),
        F.col("next.id").alias("next_id"), (F.col("next.turned") - high - 1).alias("next_gap"))


def gene_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """The genes that overlap each catalog gene, and the nearest ones on either side."""
    return neighbours(Tables(spark, folder).gene_catalog)
