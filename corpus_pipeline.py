"""The corpus pipeline: from landed documents to token ids in five stages.

Each stage takes the documents that the one before kept and returns a
DataFrame; ``run`` writes every result to the shared work folder as Parquet and
reads it back as the next stage's input, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from genefold.llm import bpe, mixing, quality_rules, secrets, simhash
from genefold.llm.common import read_landed, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject failing and depleted documents and strip boilerplate lines from the rest."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources up to the target weights and put the documents in training order."""
    return mixing.in_training_order(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("bpe encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the landed documents."""
    docs = read_landed(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
