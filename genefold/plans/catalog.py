"""Catalog lookups: proteins, gene summaries, mart queries, search and fetch, term statistics.

The remote lookups of an annotation run are joins against catalog snapshots.
Where a lookup's answer depends only on the search key (symbol and organism,
or transcript), the pick is made once per key on the catalog side and the
one-row-per-key result is joined to the genes, so genes that share a symbol
never multiply the hit rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.functions.text import dataset_name, species_name
from genefold.operators.ranking import first_n_per_key, pick_per_key, suffix_repeats
from genefold.sources.tables import Tables

SUMMARY_FIELDS = ["gene_symbol", "organism", "taxon_id", "chromosome", "start", "end", "weight", "summary"]
# Records attached per gene, and papers kept per record.
SUMMARY_HITS = 20
SEARCH_LIMIT = 20


def gene_search_keys(catalog: DataFrame) -> DataFrame:
    """Genes with a symbol, keyed by symbol and species name (``Mus musculus`` form)."""
    return catalog.where(F.col("gene_symbol").isNotNull() & F.col("organism").isNotNull()).select(
        "ensembl_id", "gene_symbol", species_name("organism").alias("species")
    )


def last_protein_hits(catalog: DataFrame, proteins: DataFrame) -> DataFrame:
    """Per gene, the protein hit with the greatest rank (ties: greatest accession) for its symbol and organism."""
    best = pick_per_key(
        proteins.select("gene_symbol", F.col("organism").alias("species"), "uniprot_id", "rank"),
        ["gene_symbol", "species"], ["rank", "uniprot_id"], last=True,
    )
    return gene_search_keys(catalog).join(best, ["gene_symbol", "species"], "inner").select(
        "ensembl_id", "gene_symbol", F.col("species").alias("organism"), "uniprot_id", "rank"
    )


def protein_hit_lists(catalog: DataFrame, proteins: DataFrame) -> DataFrame:
    """Every protein hit of each gene by (rank, accession), with the first and the last; an empty list without hits.

    The lists are made once per symbol and organism, however many genes share them.
    """
    lists = proteins.groupBy("gene_symbol", F.col("organism").alias("species")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "uniprot_id"))), lambda h: h["uniprot_id"]).alias("ids")
    )
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    genes = catalog.select("ensembl_id", "gene_symbol", species_name("organism").alias("species"))
    return genes.join(lists, ["gene_symbol", "species"], "left").select(
        "ensembl_id", F.size(ids).alias("hits"), F.get(ids, F.lit(0)).alias("first_id"),
        F.get(ids, F.size(ids) - 1).alias("last_id"), ids.alias("uniprot_ids"),
    )


def preferred_accessions(catalog: DataFrame, proteins: DataFrame) -> DataFrame:
    """Per gene, one accession for its canonical transcript.

    First canonical hit, else the last reviewed (Swiss-Prot) hit, else the
    first hit; rank ties go to the smallest accession.  The three tiers are
    computed in one grouped aggregation per transcript.
    """
    hits = proteins.where(F.col("transcript_id").isNotNull())
    canonical = F.coalesce(F.col("is_canonical"), F.lit(False))
    reviewed = F.coalesce(F.col("entry_type").contains("Swiss-Prot"), F.lit(False))
    picks = hits.groupBy("transcript_id").agg(
        F.min(F.when(canonical, F.struct("rank", "uniprot_id"))).alias("c"),
        F.min(F.when(reviewed, F.struct((-F.col("rank")).alias("r"), "uniprot_id"))).alias("s"),
        F.min(F.struct("rank", "uniprot_id")).alias("f"),
    ).select(
        "transcript_id",
        F.coalesce("c.uniprot_id", "s.uniprot_id", "f.uniprot_id").alias("uniprot_id"),
    )
    genes = catalog.select("ensembl_id", "canonical_transcript")
    joined = genes.join(picks, genes.canonical_transcript == picks.transcript_id, "left")
    return joined.select("ensembl_id", "canonical_transcript", "uniprot_id")


def matched_summaries(catalog: DataFrame, summaries: DataFrame, n: int | None = SUMMARY_HITS,
                      fields: list[str] | None = None) -> DataFrame:
    """Up to ``n`` summary records per gene with the lowest (rank, entrez_id) for its symbol and organism.

    All matching records come back if ``n`` is None.  ``fields`` are the record columns to return (all summary fields by default).
    """
    records = summaries.where(F.col("gene_symbol").isNotNull()).withColumn("species", F.col("organism"))
    top = first_n_per_key(records, ["gene_symbol", "species"], ["rank", "entrez_id"], n)
    genes = gene_search_keys(catalog)
    return genes.join(top, ["gene_symbol", "species"], "inner").select(
        "ensembl_id", "entrez_id", *(SUMMARY_FIELDS if fields is None else fields), "rank"
    )


def gene_searches(catalog: DataFrame) -> DataFrame:
    """Per gene: ``searched``, the symbols and organisms its records are found by, and ``search``, a text that names them.

    Genes with an equal ``search`` find the same records, so these need to be gathered only once.  A gene
    without a symbol has a ``search`` of its own.
    """
    named = F.when(F.col("gene_symbol").isNotNull() & F.col("organism").isNotNull(), F.struct("gene_symbol", "organism"))
    genes = catalog.where(F.col("ensembl_id").isNotNull()).groupBy("ensembl_id").agg(
        F.sort_array(F.collect_set(named)).alias("searched"))
    return genes.withColumn("search", F.when(F.size("searched") > 0, F.to_json("searched")).otherwise(F.col("ensembl_id")))


def distinct_searches(searches: DataFrame) -> DataFrame:
    """Every different search once, in the form of a gene catalog with the search in place of the gene's id."""
    rows = searches.select(F.col("search").alias("ensembl_id"), F.explode_outer("searched").alias("s"))
    return rows.select("ensembl_id", "s.gene_symbol", "s.organism").distinct()


XREF_ENTREZ = "EntrezGene"
XREF_SWISSPROT = "Swiss-Prot"


def gene_xref_rows(catalog: DataFrame, summaries: DataFrame, proteins: DataFrame) -> DataFrame:
    """Entrez and reviewed UniProt cross-references per gene, in long form.

    Entrez ids are the gene's matched summary records; Swiss-Prot ids are the
    reviewed protein entries of its symbol and organism.  A gene keeps its
    references only when it has both kinds (a mart row needs both ids), and
    every gene without a complete set comes back as one row with null
    references.  One row per (gene, database, id) carries what a mart's
    product of the two id lists would, without pairing every Entrez id with
    every protein of a gene.  ``mart_dataset`` is the first-initial dataset
    name of the gene's organism.
    """
    entrez = matched_summaries(catalog, summaries, n=None, fields=[]).select(
        "ensembl_id", F.lit(XREF_ENTREZ).alias("xref_db"), F.col("entrez_id").alias("xref_id")
    )
    reviewed = proteins.where(F.coalesce(F.col("entry_type").contains(XREF_SWISSPROT), F.lit(False))).select(
        "gene_symbol", F.col("organism").alias("species"), "uniprot_id"
    ).distinct()
    swiss = gene_search_keys(catalog).join(reviewed, ["gene_symbol", "species"], "inner").select(
        "ensembl_id", F.lit(XREF_SWISSPROT).alias("xref_db"), F.col("uniprot_id").alias("xref_id")
    )
    refs = entrez.unionByName(swiss).distinct()
    complete = refs.groupBy("ensembl_id").agg(F.count_distinct("xref_db").alias("_kinds")).where(
        F.col("_kinds") == 2
    )
    kept = refs.join(complete, "ensembl_id", "left_semi")
    genes = catalog.select("ensembl_id", dataset_name("organism", all_initials=False).alias("mart_dataset"))
    return genes.join(kept, "ensembl_id", "left").select("ensembl_id", "mart_dataset", "xref_db", "xref_id")


def reconciled_locations(catalog: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per gene, the best summary record's symbol and location, falling back field by field to the catalog."""
    best = matched_summaries(catalog, summaries, n=1).select(
        "ensembl_id", "entrez_id",
        *[F.col(c).alias(f"s_{c}") for c in ["gene_symbol", "chromosome", "start", "end"]],
    )
    joined = catalog.join(best, "ensembl_id", "left")
    return joined.select(
        "ensembl_id", "entrez_id",
        F.coalesce("s_gene_symbol", "gene_symbol").alias("gene_symbol"),
        species_name("organism").alias("organism"),
        *[F.coalesce(f"s_{c}", c).alias(c) for c in ["chromosome", "start", "end"]],
    )


def dataset_names(catalog: DataFrame) -> DataFrame:
    """Display species and derived mart dataset per gene, and whether the derived name matches the catalog."""
    derived = dataset_name("organism")
    return catalog.select(
        "ensembl_id", "organism", species_name("organism").alias("species_name"),
        derived.alias("derived_dataset"), (derived == F.col("dataset")).alias("matches_catalog"),
    )


def attribute_query(catalog: DataFrame, dataset: str, attributes: list[str], filters: dict[str, list]) -> DataFrame:
    """A mart attribute query: rows of one dataset under value-list filters, unique attribute rows."""
    cond = F.col("dataset") == dataset
    for col, values in filters.items():
        cond = cond & F.col(col).isin(values)
    return catalog.where(cond).select(*attributes).distinct()


def whole_word(column: str, word: str) -> F.Column:
    """Case-insensitive match of ``word``, taken literally, between letters and digits; false for null."""
    pattern = r"(?i)(^|[^\p{L}\p{N}])" + re.escape(word) + r"([^\p{L}\p{N}]|$)"
    return F.coalesce(F.col(column).rlike(pattern), F.lit(False))


def search_records(records: DataFrame, terms: list[tuple[str | None, str]], limit: int = SEARCH_LIMIT) -> DataFrame:
    """Records that meet every ``(field, value)`` term: the first ``limit`` ids by rank, plus the total.

    A term with a field wants that column to equal the value, whatever the
    case; one without a field wants the value as a whole word of the summary.
    The total is a global count computed once as a scalar subquery (partial
    counts per task, one value), so the top rows need no join to carry it.
    """
    met = F.lit(True)
    for field, value in terms:
        same = whole_word("summary", value) if field is None else F.lower(F.col(field).cast("string")) == value.lower()
        met = met & F.coalesce(same, F.lit(False))
    hits = records.where(met).select("entrez_id", "rank")
    total = hits.select(F.count(F.lit(1))).scalar()
    return hits.orderBy("rank", "entrez_id").limit(limit).withColumn("total", total)


def fetch_records(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Text records (symbol, organism, summary on separate lines) for the requested Entrez ids."""
    found = records.join(ids, "entrez_id", "left_semi")
    text = F.concat_ws(
        "\n", *[F.coalesce(F.col(c), F.lit("")) for c in ["gene_symbol", "organism", "summary"]]
    )
    return found.select("entrez_id", text.alias("text"))


def unique_symbols(catalog: DataFrame) -> DataFrame:
    """Symbols made unique per organism: repeats after the first (by ensembl_id) get ``_b``."""
    named = catalog.where(F.col("gene_symbol").isNotNull()).select("ensembl_id", "organism", "gene_symbol")
    labelled = suffix_repeats(named, ["organism"], "gene_symbol", "ensembl_id", "label")
    return labelled.select("ensembl_id", "organism", "gene_symbol", "label")


def term_counts(term_links: DataFrame, term_catalog: DataFrame) -> DataFrame:
    """Links and distinct genes per GO term, with the term's name and aspect.

    The distinct count is planned as an aggregation on (go_id, ensembl_id)
    followed by one on go_id, so the hot term is spread over its genes in
    the first shuffle and reduced map-side in the second.
    """
    links = term_links.where(F.col("go_id").isNotNull() & (F.col("go_id") != ""))
    counts = links.groupBy("go_id").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("ensembl_id").alias("genes")
    )
    return counts.join(term_catalog.select("go_id", "go_name", "go_aspect"), "go_id", "left").select(
        "go_id", "go_name", "go_aspect", "links", "genes"
    )


def approx_term_genes(term_links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact links and approximate distinct genes (HyperLogLog++) per GO term."""
    links = term_links.where(F.col("go_id").isNotNull() & (F.col("go_id") != ""))
    return links.groupBy("go_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.approx_count_distinct("ensembl_id", rsd).alias("approx_genes"),
    )


def unresolved_links(term_links: DataFrame, term_catalog: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct link triples whose term is empty or unknown, or whose gene is not in its dataset's catalog."""
    triples = term_links.groupBy("dataset", "ensembl_id", "go_id").agg(F.count(F.lit(1)).alias("links"))
    terms = term_catalog.select(F.col("go_id").alias("known_go")).distinct()
    genes = catalog.select(F.col("ensembl_id").alias("known_gene"), F.col("dataset").alias("known_ds")).distinct()
    flagged = triples.join(terms, triples.go_id == terms.known_go, "left").join(
        genes, (triples.ensembl_id == genes.known_gene) & (triples.dataset == genes.known_ds), "left"
    )
    unknown_term = F.col("go_id").isNull() | (F.col("go_id") == "") | F.col("known_go").isNull()
    unknown_gene = F.col("known_gene").isNull()
    return flagged.select(
        "dataset", "ensembl_id", "go_id", unknown_term.alias("unknown_term"), unknown_gene.alias("unknown_gene"), "links"
    ).where(F.col("unknown_term") | F.col("unknown_gene"))


# ---------------------------------------------------------------- jobs


def match_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog gene, the protein found by symbol and organism, keeping the last-ranked hit."""
    t = Tables(spark, folder)
    return last_protein_hits(t.gene_catalog, t.protein_catalog)


def gene_protein_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every protein hit of each catalog gene in result order, with the first and last to choose from."""
    t = Tables(spark, folder)
    return protein_hit_lists(t.gene_catalog, t.protein_catalog)


def preferred_protein(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred accession per gene's canonical transcript: first canonical hit, else last reviewed, else first."""
    t = Tables(spark, folder)
    return preferred_accessions(t.gene_catalog, t.protein_catalog)


def match_gene_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty gene-summary records per catalog gene, matched by symbol and organism in rank order."""
    t = Tables(spark, folder)
    return matched_summaries(t.gene_catalog, t.summary_catalog)


def gene_xrefs(spark: SparkSession, folder: str) -> DataFrame:
    """Entrez and Swiss-Prot cross-references of every catalog gene."""
    t = Tables(spark, folder)
    return gene_xref_rows(t.gene_catalog, t.summary_catalog, t.protein_catalog)


def reconcile_gene_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene, the best summary record's symbol and location, falling back field by field to the catalog."""
    t = Tables(spark, folder)
    return reconciled_locations(t.gene_catalog, t.summary_catalog)


def gene_dataset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display species and derived mart dataset of every catalog gene, and whether it matches the catalog's dataset."""
    return dataset_names(Tables(spark, folder).gene_catalog)


def mart_query(spark: SparkSession, folder: str) -> DataFrame:
    """Protein-coding and lncRNA human genes on the sex and mitochondrial chromosomes."""
    return attribute_query(
        Tables(spark, folder).gene_catalog,
        "hsapiens_gene_ensembl",
        ["ensembl_id", "gene_symbol", "chromosome", "start", "end", "gene_type"],
        {"chromosome": ["X", "Y", "MT"], "gene_type": ["protein_coding", "lncRNA"]},
    )


def search_gene_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Human summary records mentioning kinases: the top twenty ids and the total."""
    return search_records(Tables(spark, folder).summary_catalog, [("organism", "Homo sapiens"), (None, "kinase")])


def fetch_summary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Text records for the Entrez ids named by the landed summary payloads."""
    t = Tables(spark, folder)
    ids = t.raw_payloads.where(F.col("source") == "ncbi_gene").select(F.col("record_key").alias("entrez_id")).distinct()
    return fetch_records(t.summary_catalog, ids)


def suffix_duplicate_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Gene symbols made unique per organism: every repeat after the first (by gene id) gets ``_b``."""
    return unique_symbols(Tables(spark, folder).gene_catalog)


def chromosome_pattern_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Genes on scaffolds (GL...) or on a chromosome named with MT."""
    cat = Tables(spark, folder).gene_catalog
    return cat.where(F.col("chromosome").rlike("GL[0-9]+|MT")).select("ensembl_id", "gene_symbol", "chromosome")


def term_gene_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per GO term, the number of links and of distinct genes, with the term's name and aspect."""
    t = Tables(spark, folder)
    return term_counts(t.term_links, t.term_catalog)


def approx_genes_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct genes per GO term (HyperLogLog), for term popularity over very large link tables."""
    return approx_term_genes(Tables(spark, folder).term_links)


def unresolved_term_links(spark: SparkSession, folder: str) -> DataFrame:
    """Term links whose GO id is empty or unknown to the term catalog, or whose gene is unknown to the gene catalog."""
    t = Tables(spark, folder)
    return unresolved_links(t.term_links, t.term_catalog, t.gene_catalog)
