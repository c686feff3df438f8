"""Request lists: normalisation, validation, routing and the genes of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.functions.text import is_gene_id, normalized_id
from genefold.session import fresh_work_path
from genefold.sources.sinks import replace_table, stored_result, write_ordered_table
from genefold.sources.tables import Tables

# Id prefix routing rules, in priority order: prefix, mart dataset, organism.
# The first rule whose prefix starts an id wins (so ENSG also claims ENSGALG ids).
PREFIX_RULES = [
    ("ENSG", "hsapiens_gene_ensembl", "Homo sapiens"),
    ("ENSMUSG", "mmusculus_gene_ensembl", "Mus musculus"),
    ("ENSDARG", "drerio_gene_ensembl", "Danio rerio"),
    ("ENSXETG", "xtropicalis_gene_ensembl", "Xenopus tropicalis"),
    ("ENSGALG", "ggallus_gene_ensembl", "Gallus gallus"),
    ("ENSBTAG", "btaurus_gene_ensembl", "Bos taurus"),
    ("ENSRNOG", "rnorvegicus_gene_ensembl", "Rattus norvegicus"),
    ("ENSOARG", "oaries_gene_ensembl", "Ovis aries"),
    ("ENSCSAG", "cfamiliaris_gene_ensembl", "Canis familiaris"),
]

GENE_COLUMNS = [
    "ensembl_id", "gene_symbol", "organism", "description", "gene_type",
    "chromosome", "strand", "start", "end",
]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalise ids, flag valid ones and mark the first valid occurrence of each id in its run.

    The first occurrence is found with a grouped ``min`` over ``(pos,
    request_id)`` per ``(run_id, id)`` and joined back on the unique
    ``request_id``: partial aggregation keeps a hot id cheap, where a window
    would pull all of its rows into one task.
    """
    norm = requests.select(
        "request_id", "run_id", "pos", "requested_at",
        normalized_id("requested_id").alias("normalized_id"),
    ).withColumn("is_valid", is_gene_id("normalized_id"))
    firsts = (
        norm.where("is_valid")
        .groupBy("run_id", "normalized_id")
        .agg(F.min(F.struct("pos", "request_id")).alias("first"))
        .select(F.col("first.request_id").alias("first_request_id"))
    )
    flagged = norm.join(firsts, norm.request_id == firsts.first_request_id, "left")
    return flagged.select(
        "request_id", "run_id", "pos", "normalized_id", "is_valid",
        F.col("first_request_id").isNotNull().alias("first_pos"), "requested_at",
    )


def run_keys(requests: DataFrame) -> DataFrame:
    """One row per run and distinct non-empty normalised id, at its first position in the run."""
    norm = requests.select("run_id", "pos", normalized_id("requested_id").alias("ensembl_id"))
    return (
        norm.where(F.col("ensembl_id").isNotNull() & (F.col("ensembl_id") != ""))
        .groupBy("run_id", "ensembl_id")
        .agg(F.min("pos").alias("pos"))
    )


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-empty normalised ids requested in any run."""
    return run_keys(requests).select("ensembl_id").distinct()


def lookup_genes(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog attributes to each run key; a miss keeps the id with null attributes.

    ``catalog_match`` tells a found id from a miss for callers that need it.
    """
    cat = catalog.select(
        F.col("ensembl_id").alias("catalog_match"),
        *[F.col(c) for c in GENE_COLUMNS if c != "ensembl_id"],
    )
    joined = keys.join(cat, keys.ensembl_id == cat.catalog_match, "left")
    return joined.select("run_id", "pos", *GENE_COLUMNS, "catalog_match")


def run_genes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The typed gene table of each run (one row per run and distinct requested id)."""
    return lookup_genes(run_keys(requests), catalog).drop("catalog_match")


def route_by_prefix(ids: DataFrame, id_col: str = "normalized_id", rules=PREFIX_RULES) -> DataFrame:
    """Dataset and organism of each id from the first matching prefix rule; null when none matches.

    The rule list is a fixed handful of rows, so it compiles to one CASE chain
    evaluated in place: no join and no shuffle.
    """
    dataset = organism = None
    for prefix, ds, org in rules:
        hit = F.col(id_col).startswith(prefix)
        dataset = F.when(hit, ds) if dataset is None else dataset.when(hit, ds)
        organism = F.when(hit, org) if organism is None else organism.when(hit, org)
    return ids.withColumn("dataset", dataset).withColumn("organism", organism)


def routed_attributes(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mart-style attribute rows of each run key, looked up only in the dataset its id prefix routes to.

    Keys whose id matches no rule, or that the routed dataset does not hold,
    give no row; ``organism`` is the rule's display name.  The join on
    ``(ensembl_id, dataset)`` lets a catalog partitioned by dataset prune to
    the routed datasets.
    """
    routed = route_by_prefix(keys, id_col="ensembl_id").where(F.col("dataset").isNotNull())
    cat = catalog.select("ensembl_id", "dataset", "gene_symbol", "chromosome", "description", "start", "end")
    found = routed.join(cat, ["ensembl_id", "dataset"], "inner")
    return found.select("run_id", "pos", "ensembl_id", "gene_symbol", "chromosome", "description", "start", "end",
                        "dataset", "organism")


def fill_defaults(genes: DataFrame) -> DataFrame:
    """The early one-hit lookup's sentinels: ``N/A`` for missing text, ``Not found`` for a miss."""
    text = ["gene_symbol", "organism", "description", "gene_type", "chromosome"]
    found = F.when(F.col("catalog_match").isNull(), F.lit("Not found")).otherwise(F.col("ensembl_id"))
    return genes.select(
        "run_id", "ensembl_id", found.alias("found"),
        *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in text],
    )


def interactions_touching(interactions: DataFrame, ids: DataFrame, include_interactors: bool = True) -> DataFrame:
    """Interaction rows with at least one end among ``ids``; ``both_requested`` when both are.

    ``include_interactors=False`` keeps only interactions among the ids
    themselves (both ends requested).

    Two equi-joins against the distinct id list (never an OR join, which
    would fall back to a nested loop).  The id side has one row per key, so a
    hub gene only skews the probe side, which adaptive execution splits.
    """
    a = ids.select(F.col("ensembl_id").alias("hit_a"))
    b = ids.select(F.col("ensembl_id").alias("hit_b"))
    joined = (
        interactions.join(a, interactions.gene_a == a.hit_a, "left")
        .join(b, interactions.gene_b == b.hit_b, "left")
    )
    either = F.col("hit_a").isNotNull() | F.col("hit_b").isNotNull()
    joined = joined.where(either if include_interactors else F.col("hit_a").isNotNull() & F.col("hit_b").isNotNull())
    return joined.select(
        "interaction_id", "gene_a", "gene_b", "experimental_system",
        (F.col("hit_a").isNotNull() & F.col("hit_b").isNotNull()).alias("both_requested"),
    )


def interaction_pair_counts(interactions: DataFrame) -> DataFrame:
    """Distinct unordered pairs with their record count and sorted distinct systems."""
    pairs = interactions.where(F.col("gene_a").isNotNull() & F.col("gene_b").isNotNull()).select(
        F.least("gene_a", "gene_b").alias("gene_low"),
        F.greatest("gene_a", "gene_b").alias("gene_high"),
        "experimental_system",
    )
    return pairs.groupBy("gene_low", "gene_high").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("experimental_system")).alias("systems"),
    )


def write_request_lists(validated: DataFrame, out: str) -> None:
    """Invalid requests to ``<out>/quarantine``; valid ones as each run's ordered key list in ``<out>/keys``."""
    replace_table(validated.where(~F.col("is_valid")), f"{out}/quarantine")
    keys = validated.where("is_valid").select("run_id", "pos", "request_id", "normalized_id", "first_pos")
    write_ordered_table(keys, f"{out}/keys", ["run_id", "pos", "request_id"])


# ---------------------------------------------------------------- jobs


def request_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every request row with its normalised id, validity and first-occurrence flag.

    Stores these rows, the invalid ones and each run's key list in the folders
    ``requests``, ``quarantine`` and ``keys`` of ``out``.
    """
    out = out or fresh_work_path(spark, "request_validation")
    validated = stored_result(validate_requests(Tables(spark, folder).gene_requests).drop("requested_at"), "requests", f"{out}/requests")
    write_request_lists(validated, out)
    return validated


def stage_genes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The gene table of every run, stored at ``out``: distinct requested ids with catalog attributes or nulls."""
    t = Tables(spark, folder)
    return stored_result(run_genes(t.gene_requests, t.gene_catalog), "genes", out)


def gene_lookup_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Run genes with sentinel text in place of nulls, as the one-hit lookup reported them."""
    t = Tables(spark, folder)
    return fill_defaults(lookup_genes(run_keys(t.gene_requests), t.gene_catalog))


def route_ids_by_prefix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every request routed to a mart dataset and organism by its id prefix.

    Stores the routes and those that no rule matches in the folders ``routes``
    and ``unrouted`` of ``out``.
    """
    out = out or fresh_work_path(spark, "route_ids_by_prefix")
    reqs = Tables(spark, folder).gene_requests.select(
        "request_id", normalized_id("requested_id").alias("normalized_id")
    )
    routed = stored_result(route_by_prefix(reqs), "routes", f"{out}/routes")
    replace_table(routed.where(F.col("dataset").isNull()), f"{out}/unrouted")
    return routed


def routed_gene_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes of every run's requested ids from the dataset their prefix routes to."""
    t = Tables(spark, folder)
    return routed_attributes(run_keys(t.gene_requests), t.gene_catalog)


def interactions_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction records touching any requested gene."""
    t = Tables(spark, folder)
    return interactions_touching(t.interactions, requested_ids(t.gene_requests))


def interaction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unordered interaction pairs with counts and systems."""
    return interaction_pair_counts(Tables(spark, folder).interactions)
