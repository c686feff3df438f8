"""Mixing sources to target weights: temperature-scaled shares, realised in permuted blocks.

Each source's weight is its token share raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is found by bisection, so
that the mix meets a target entropy or repeats no source too often.  Sources
are cut into small blocks of documents; every epoch of a source runs through a
new permutation of its blocks until the source's token budget is used, and all
sources are spread evenly over the chunks of the training order.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genefold.llm.common import SPACE_RUN, SPACES, read_landed, stored


@dataclass(frozen=True)
class Mix:
    """What the mix must meet, and how finely it is realised.

    ``max_repeats``: no source is repeated more often than this relative to the
    least repeated one.  ``entropy``: the entropy of the weights as a share of
    the way from the sources' own entropy (0) to equal weights (1), at most.
    ``budget``: tokens of the mix; by default the smallest mix that holds every
    document at least once.  ``block_tokens`` and ``chunk_tokens``: mean sizes
    of a block of one source and of a chunk of the training order.
    """

    max_repeats: float = 2.0
    entropy: float = 1.0
    budget: int | None = None
    block_tokens: int = 50_000
    chunk_tokens: int = 1_000_000
    seed: int = 17


#: A source of several documents is cut into at least this many blocks, so that its budget is met closely.
LEAST_BLOCKS = 64
#: Exponents tried side by side in each pass of the bisection, and the number of passes.
TRIED, PASSES = 16, 5


def count_tokens(text: Column) -> Column:
    """Words of a text; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.regexp_count(trimmed, F.lit(SPACE_RUN)) + 1).cast("long")


def _keys(source: Column, doc_id: Column, text: Column, seed: int) -> list[Column]:
    return [F.coalesce(source, F.lit("")).alias("source"), F.xxhash64(F.lit(seed), doc_id, text).alias("draw")]


def find_exponent(sources: DataFrame, mix: Mix) -> float:
    """The smallest exponent at which the weights of ``sources`` (column ``tokens``) keep both limits.

    Entropy and repeats both fall as the exponent grows, so each pass keeps the
    interval between the last exponent that breaks a limit and the first that
    keeps both.  A pass sends one row of sums to Spark's driver.
    """
    filled = sources.filter("tokens > 0")
    largest = filled.agg(F.max("tokens")).first()[0]
    if largest is None:
        return 1.0
    size = F.log(F.col("tokens") / F.lit(float(largest)))

    def entropies(exponents: list[float]) -> tuple[list[float], float]:
        sums = [c for a in exponents for c in (F.sum(F.exp(a * size)), F.sum(size * F.exp(a * size)))]
        row = filled.agg(F.min(size), *sums, *[F.log(F.sum(F.exp(a * size))) for a in exponents]).first()
        n = len(exponents)
        return [row[1 + 2 * n + i] - a * row[2 + 2 * i] / row[1 + 2 * i] for i, a in enumerate(exponents)], row[0]

    (even, own), smallest = entropies([0.0, 1.0])
    most = own + mix.entropy * (even - own) + 1e-9
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        found, _smallest = entropies(tried)
        keeps = [h <= most and (a - 1) * smallest <= math.log(mix.max_repeats) + 1e-9 for a, h in zip(tried, found)]
        first = keeps.index(True) if True in keeps else TRIED
        low, high = tried[max(0, first - 1)], tried[first]
    return high


def plan_blocks(counted: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """``sources`` with weight, budget and number of blocks, and the placed ``blocks`` with epoch and chunk.

    ``counted`` holds ``source``, ``draw`` and ``tokens`` of every document.
    """
    sources = stored(counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "mix-sources")
    exponent = find_exponent(sources, mix)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    total = sources.agg(F.sum(power), F.max(F.when(F.col("tokens") > 0, F.col("tokens") / power))).first()
    scale = total[0] or 1.0
    budget = float(mix.budget or (total[1] or 0.0) * scale)
    # A source without tokens keeps its documents once: they cost nothing.
    sources = sources.select(
        "source", "tokens", (power / F.lit(scale)).alias("weight"),
        (power / F.lit(scale) * F.lit(budget)).alias("source_budget"),
        F.greatest(F.lit(1), F.least("documents", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("tokens") / mix.block_tokens)))).alias("n_blocks"),
    )
    chunks = max(1, round(budget / mix.chunk_tokens))
    blocks = (
        counted.join(sources, "source").groupBy("source", F.expr("pmod(draw, n_blocks)").alias("block"))
        .agg(F.sum(counted["tokens"]).alias("block_tokens"))
        .join(sources, "source")
    )
    epochs = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("source_budget") / F.col("tokens") - 1e-6).cast("int") - 1))
    every = blocks.withColumn("epoch", F.explode(F.when(F.col("tokens") > 0, epochs).otherwise(F.array(F.lit(0)))))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(mix.seed), "block", "epoch"), "block")
    before = F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("block_tokens")
    # The default budget holds every document once, also those without words that come after the last token.
    whole = F.lit(not mix.budget) & (F.col("epoch") == 0)
    placed = every.withColumn("start", F.col("epoch") * F.col("tokens") + before).filter(
        (F.col("start") < F.col("source_budget") * (1 - 1e-9)) | (F.col("tokens") == 0) | whole)
    chunk = F.when(F.col("tokens") > 0, F.least(F.lit(chunks - 1), F.floor(F.col("start") / F.col("source_budget") * chunks))).otherwise(0)
    return sources, placed.select("source", "block", "epoch", chunk.cast("int").alias("chunk"), "weight")


def mix_documents(docs: DataFrame, mix: Mix = Mix(), doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``row`` (all columns of ``docs``), ``source``, ``weight``, ``epoch``, ``chunk``, ``place`` and ``n_tokens`` for each use of a document.

    Reading the chunks in order, and each by ``place``, gives the training
    order.  With the default budget every document is used at least once.  A
    null source is a source of its own; repeated rows are placed together and
    each used; documents without words cost no budget and are used with their
    block.
    """
    columns = _keys(F.col(source), F.col(doc_id), F.col(text), mix.seed)
    counted = stored(docs.select(*columns, count_tokens(F.col(text)).alias("tokens")), "mix-counted")
    sources, blocks = plan_blocks(counted, mix)
    rows = docs.select(F.struct(*docs.columns).alias("row"), *columns, count_tokens(F.col(text)).alias("n_tokens"))
    return (
        rows.join(sources.select("source", "n_blocks"), "source")
        .withColumn("block", F.expr("pmod(draw, n_blocks)"))
        .join(stored(blocks, "mix-blocks"), ["source", "block"])
        .select("row", "source", "weight", "epoch", "chunk", F.xxhash64("draw", "epoch").alias("place"), "n_tokens")
    )


def in_training_order(docs: DataFrame, mix: Mix = Mix(), **columns) -> DataFrame:
    """The mixed documents with their own columns, sorted into the training order across and within partitions."""
    placed = mix_documents(docs, mix, **columns)
    return placed.repartitionByRange("chunk", "place").sortWithinPartitions("chunk", "place").select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each landed document comes in the training order, once for each use."""
    docs = read_landed(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_documents(docs).select(F.col("row.doc_id").alias("doc_id"), "source", "weight", "epoch", "chunk", "place", "n_tokens")
