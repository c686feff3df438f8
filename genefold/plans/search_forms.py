"""Searches for a gene's summary records over an inverted word index.

A search of several words is looked up by its rarest word alone; the few
records that hold it are then compared with the other words.  Words such as an
organism's name, which stand in most records, are so never joined on unless a
search has nothing rarer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.sources.tables import Tables

WORD = r"[\p{L}\p{N}]+"


def words_in(*texts: str) -> Column:
    """The distinct words (unbroken runs of letters and digits) of all texts, in lower case and sorted."""
    whole = F.lower(F.concat_ws(" ", *texts))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))))


def word_search(records: DataFrame, searches: DataFrame) -> DataFrame:
    """``total`` and ``first_id`` (lowest rank, then id) of the records that hold all ``words`` of each search.

    ``records`` has entrez_id, rank and its ``found`` words; ``searches`` a
    distinct, non-empty array ``words``.  Searches without a hit give no row.
    """
    hit = F.struct("rank", "entrez_id")
    index = records.select(F.explode("found").alias("word"), "rank", "entrez_id")
    sizes = index.groupBy("word").agg(F.count("*").alias("size"), F.min(hit).alias("first"))
    asked = searches.select("words", F.explode("words").alias("word")).join(sizes, "word", "left")
    rarest = asked.groupBy("words").agg(F.min(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "word", "first")).alias("r")).where(
        "r.size > 0").select("words", "r.*")
    # One word: the index knows the answer.  More words: read the rarest one's records and compare.
    single = rarest.where(F.size("words") == 1).select("words", F.col("size").alias("total"), "first")
    near = rarest.where(F.size("words") > 1).select("words", "word").join(index, "word").select("words", "entrez_id")
    met = near.join(records, "entrez_id").where(F.size(F.array_except("words", "found")) == 0)
    return single.union(met.groupBy("words").agg(F.count("*").alias("total"), F.min(hit).alias("first"))).select(
        "words", "total", F.col("first.entrez_id").alias("first_id"))


def form_hits(catalog: DataFrame, summaries: DataFrame) -> DataFrame:
    """Hits of three searches per distinct gene symbol and organism: by fields, by free text, by symbol only."""
    genes = catalog.where("gene_symbol IS NOT NULL AND organism IS NOT NULL").select("gene_symbol", "organism").distinct()
    spaced = genes.withColumn("name", F.translate("organism", "_", " "))
    by_field = summaries.groupBy(F.lower("gene_symbol").alias("s"), F.lower("organism").alias("o")).agg(
        F.count("*").alias("total"), F.min(F.struct("rank", "entrez_id"))["entrez_id"].alias("first_id"))
    fields = spaced.withColumn("s", F.lower("gene_symbol")).withColumn("o", F.lower("name")).join(by_field, ["s", "o"], "left").select(
        "gene_symbol", "organism", F.lit("fields").alias("form"), "total", "first_id")
    symbol, both = words_in("gene_symbol"), words_in("gene_symbol", "name")
    none = F.array().cast("array<string>")
    worded = spaced.select("gene_symbol", "organism", F.explode(F.array(
        F.struct(F.lit("free").alias("form"), F.when(F.size(symbol) > 0, both).otherwise(none).alias("words")),
        F.struct(F.lit("symbol").alias("form"), symbol.alias("words")))).alias("f")).select("gene_symbol", "organism", "f.*")
    records = summaries.select("entrez_id", "rank", words_in("entrez_id", "gene_symbol", "organism", "summary").alias("found"))
    hits = word_search(records, worded.where(F.size("words") > 0).select("words").distinct())
    texts = worded.join(hits, "words", "left").select("gene_symbol", "organism", "form", "total", "first_id")
    return fields.union(texts).withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))


def search_form_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which form of search finds the summary records of each catalog gene's name, and how many."""
    t = Tables(spark, folder)
    return form_hits(t.gene_catalog, t.summary_catalog)
