"""Expression matrices: valid count cells, per-gene and per-sample statistics, and the heatmap.

Cells are long ``(experiment_id, gene_id, sample_id, value)`` rows.  Every
statistic is a grouped aggregation keyed by experiment, so experiments spread
across the cluster; distances and clustering split large experiments further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genefold.functions.text import display_label, log_plus, r_text
from genefold.operators.linkage import dendrogram_leaves, merge_clusters, stored
from genefold.operators.matrix import column_distances, exact_variance, low_median, row_zscores
from genefold.operators.ranking import first_n_per_key, rows_at_max
from genefold.session import fresh_work_path
from genefold.sources.sinks import read_like, replace_table
from genefold.sources.tables import Tables

TOP_GENES = 50
# percentile_approx accuracy: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def cells_with_status(counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Every count row with its experiment and a rejection reason (null for valid cells)."""
    s = samples.select("sample_id", "experiment_id")
    joined = counts.join(s, "sample_id", "left")
    reason = F.when(F.col("read_count").isNull(), "missing count").when(
        F.col("experiment_id").isNull(), "unknown sample"
    )
    return joined.withColumn("reason", reason)


def valid_cells(counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Cells with a count and a known sample; ``value`` is the count as a double."""
    s = samples.select("sample_id", "experiment_id")
    joined = counts.where(F.col("read_count").isNotNull()).join(s, "sample_id", "inner")
    return joined.select("experiment_id", "gene_id", "sample_id", "read_count",
                         F.col("read_count").cast("double").alias("value"))


def rejected_cells(counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Rejected cells with the reason, for the quarantine table."""
    return cells_with_status(counts, samples).where(F.col("reason").isNotNull()).select(
        "gene_id", "sample_id", "read_count", "reason"
    )


def gene_means(cells: DataFrame) -> DataFrame:
    return cells.groupBy("experiment_id", "gene_id").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("read_count") / F.count(F.lit(1))).alias("mean")
    )


def gene_medians(cells: DataFrame) -> DataFrame:
    return cells.groupBy("experiment_id", "gene_id").agg(
        F.count(F.lit(1)).alias("n"), F.median("value").alias("median")
    )


def gene_variances(cells: DataFrame) -> DataFrame:
    return cells.groupBy("experiment_id", "gene_id").agg(
        F.count(F.lit(1)).alias("n"), exact_variance("read_count").alias("variance")
    )


def sample_stats(cells: DataFrame) -> DataFrame:
    return cells.groupBy("experiment_id", "sample_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("read_count") / F.count(F.lit(1))).alias("mean"),
        F.median("value").alias("median"),
    )


def top_variable(cells: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """The ``k`` genes with the highest raw-count variance per experiment (ties by gene id)."""
    ranked = gene_variances(cells).where(F.col("variance").isNotNull())
    top = first_n_per_key(ranked, ["experiment_id"], [F.desc("variance"), "gene_id"], k, rank_col="rank")
    return top.select("experiment_id", F.col("rank").cast("int").alias("rank"), "gene_id", "variance")


def log_cells(cells: DataFrame) -> DataFrame:
    return cells.select("experiment_id", "gene_id", "sample_id", log_plus("value", 2.0, 1.0).alias("value"))


def top_gene_zscores(cells: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """Row-scaled log values of the top genes: one row per cell of a top gene."""
    top = top_variable(cells, k).select("experiment_id", "gene_id", F.col("rank").alias("gene_rank"))
    logged = log_cells(cells).join(top, ["experiment_id", "gene_id"], "inner")
    return row_zscores(logged, ["experiment_id", "gene_id"], "value", "z")


def ordered_samples(samples: DataFrame) -> DataFrame:
    """1-based sample position per experiment after sorting by dex, cell, pos, sample id (nulls last)."""
    w = Window.partitionBy("experiment_id").orderBy(
        F.col("dex").asc_nulls_last(), F.col("cell").asc_nulls_last(), F.col("pos").asc_nulls_last(), "sample_id"
    )
    return samples.select(
        "experiment_id", "sample_id", F.row_number().over(w).cast("int").alias("col_pos"), "dex", "cell"
    )


def heatmap_cells(cells: DataFrame, samples: DataFrame, catalog: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """The heatmap's numbers: top genes labelled, logged, row-scaled, with sample annotations and order."""
    z = top_gene_zscores(cells, k)
    labels = catalog.select(F.col("ensembl_id").alias("gene_id"), "gene_symbol")
    order = ordered_samples(samples).select("sample_id", "col_pos", "cell", "dex")
    out = z.join(labels, "gene_id", "left").join(order, "sample_id", "left")
    return out.select(
        "experiment_id", "gene_rank", "gene_id", display_label("gene_symbol", "gene_id").alias("label"),
        "sample_id", "col_pos", "cell", "dex", F.col("value").alias("log_value"), "z",
    )


def sample_pair_distances(cells: DataFrame, blocks: int | None = None) -> DataFrame:
    """Euclidean distance between each pair of an experiment's samples over their shared genes' log values."""
    d = column_distances(log_cells(cells), "experiment_id", "gene_id", "sample_id", "value", blocks)
    return d.select("experiment_id", F.col("a").alias("sample_a"), F.col("b").alias("sample_b"),
                    F.col("shared").alias("genes"), "distance")


def scaled_grid(cells: DataFrame, samples: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """The heatmap's matrix without gaps: a row for every sample and top gene of an experiment.

    ``z`` is 0 where it is null or the cell is missing.  ``gene_no`` is the
    gene's variance rank and ``sample_no`` the sample's place by position, then
    id.  An experiment without top genes has one row per sample, with a null gene.
    """
    numbered = samples.where(F.col("experiment_id").isNotNull()).select(
        "experiment_id", "sample_id",
        F.row_number().over(Window.partitionBy("experiment_id").orderBy("pos", "sample_id")).alias("sample_no"))
    scaled = top_gene_zscores(cells, k).select("experiment_id", "gene_id", "sample_id", "z")
    top = top_variable(cells, k).select("experiment_id", "gene_id", F.col("rank").alias("gene_no"))
    grid = numbered.join(top, "experiment_id", "left").join(scaled, ["experiment_id", "gene_id", "sample_id"], "left")
    return grid.withColumn("z", F.coalesce("z", F.lit(0.0)))


def top_gene_pair_distances(cells: DataFrame, samples: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """Distances between each experiment's top genes over their row-scaled values in all samples."""
    grid = scaled_grid(cells, samples, k).where(F.col("gene_id").isNotNull())
    return column_distances(grid, "experiment_id", "sample_id", "gene_id", "z").select(
        "experiment_id", F.col("a").alias("gene_a"), F.col("b").alias("gene_b"), "distance")


def _merges(grid: DataFrame, axis: str) -> DataFrame:
    """Complete-linkage merges of the grid's genes or samples; distances are rounded to 9 decimals."""
    if axis == "gene":
        items, alike = grid.where(F.col("gene_id").isNotNull()), None
    else:
        # Samples with equal columns, such as all without cells, merge at height 0 before anything else.
        columns = grid.groupBy("experiment_id", "sample_no").agg(
            F.sort_array(F.collect_list(F.struct("gene_no", "z"))).alias("column"))
        keyed = columns.select("experiment_id", "sample_no", F.sha2(F.to_json("column"), 256).alias("key"))
        first = keyed.groupBy("experiment_id", "key").agg(F.min("sample_no").alias("low"))
        alike = keyed.join(first, ["experiment_id", "key"]).where("sample_no > low").select(
            F.col("experiment_id").alias("group_id"), "low", F.col("sample_no").alias("high"), F.lit(0.0).alias("height"))
        items = grid.join(first.select("experiment_id", F.col("low").alias("sample_no")), ["experiment_id", "sample_no"], "left_semi")
    other = {"gene": "sample_no", "sample": "gene_no"}[axis]
    d = column_distances(items.withColumn(other, F.coalesce(other, F.lit(0))), "experiment_id", other, f"{axis}_no", "z")
    a, b = F.col("a").cast("int"), F.col("b").cast("int")
    merges = merge_clusters(d.select(F.col("experiment_id").alias("group_id"), F.least(a, b).alias("low"),
                                     F.greatest(a, b).alias("high"), F.round("distance", 9).alias("height")))
    return merges if alike is None else merges.union(alike)


def linkage_heights(cells: DataFrame, samples: DataFrame, axis: str, k: int = TOP_GENES) -> DataFrame:
    """Complete-linkage merge heights per experiment over the top genes (``axis='gene'``) or all samples."""
    order = Window.partitionBy("group_id").orderBy("height", "low", "high")
    return _merges(stored(scaled_grid(cells, samples, k)), axis).select(
        F.col("group_id").alias("experiment_id"), F.row_number().over(order).alias("step"), "height")


def cluster_order(cells: DataFrame, samples: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """Dendrogram leaf order of the top genes and of all samples per experiment (items in matrix order).

    An experiment without top genes has no heatmap and no rows.
    """
    grid = stored(scaled_grid(cells, samples, k).where(F.col("gene_id").isNotNull()))

    def leaves(axis: str) -> DataFrame:
        items = grid.select(
            F.col("experiment_id").alias("group_id"), F.col(f"{axis}_no").alias("no"), F.col(f"{axis}_id").alias("item_id")).distinct()
        return dendrogram_leaves(items, _merges(grid, axis)).select(
            F.col("group_id").alias("experiment_id"), F.lit(axis).alias("axis"), "item_id", "leaf_pos")

    return leaves("gene").union(leaves("sample"))


def _filled(cells: str, n: F.Column) -> F.Column:
    """The values of ``(col_pos, value)`` cells in column order, null where one of the ``n`` columns has none.

    Every column adds an empty cell that sorts just before its real one; the last cell of each column counts.
    """
    blank = F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(i.alias("col_pos"), F.lit(None).cast("double").alias("value")))
    ordered = F.transform(F.array(F.sort_array(F.concat(F.col(cells), blank))), lambda both: F.filter(
        both, lambda c, i: ~c["col_pos"].eqNullSafe(F.get(both, i + 1)["col_pos"])))
    return F.transform(ordered[0], lambda c: c["value"])


def wide_matrix(cells: DataFrame, samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per experiment and gene: its label and the counts in the experiment's sample order.

    ``values[i]`` is the count of the sample at ``col_pos = i + 1`` (null when
    the cell is missing); ``sample_ids`` names the columns in the same order.
    """
    order = ordered_samples(samples).select("experiment_id", "sample_id", "col_pos")
    columns = order.groupBy("experiment_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("col_pos", "sample_id"))), lambda s: s["sample_id"]).alias(
            "sample_ids"
        )
    )
    placed = cells.join(order, ["experiment_id", "sample_id"], "inner")
    rows = placed.groupBy("experiment_id", "gene_id").agg(F.collect_list(F.struct("col_pos", "value")).alias("_cells"))
    labels = catalog.select(F.col("ensembl_id").alias("gene_id"), "gene_symbol")
    out = rows.join(columns, "experiment_id", "inner").join(labels, "gene_id", "left")
    return out.select(
        "experiment_id", "gene_id", display_label("gene_symbol", "gene_id").alias("label"), "sample_ids",
        _filled("_cells", F.size("sample_ids")).alias("values"),
    )


def clean_samples(samples: DataFrame) -> DataFrame:
    """The sample sheet with uniform treatment and cell values, and a readable label per sample.

    White space around values goes, treatments are in lower case, and an empty
    cell line is null.  A label is treatment, cell line (``NA`` for null) and a
    running number in column order, so none occurs twice in an experiment.
    """

    def trimmed(c: str) -> F.Column:
        return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")

    cleaned = samples.select(
        "sample_id", "experiment_id", "pos", F.nullif(trimmed("cell"), F.lit("")).alias("cell"), F.lower(trimmed("dex")).alias("dex"),
        F.col("cell").alias("_cell"), F.col("dex").alias("_dex"),
    )
    name = F.concat_ws("_", F.coalesce("dex", F.lit("NA")), F.coalesce("cell", F.lit("NA")))
    number = F.row_number().over(Window.partitionBy("experiment_id", name).orderBy("pos", "sample_id"))
    return cleaned.select(
        "sample_id", "experiment_id", "pos", "cell", "dex", F.coalesce(F.col("dex").isin("trt", "untrt"), F.lit(False)).alias("known_dex"),
        (~(F.col("dex").eqNullSafe(F.col("_dex")) & F.col("cell").eqNullSafe(F.col("_cell")))).alias("changed"),
        F.concat_ws("_", name, number.cast("string")).alias("label"),
    )


def approx_medians(cells: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    return cells.groupBy("experiment_id", "gene_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("approx_median")
    )


def sized_values(cells: DataFrame) -> DataFrame:
    """Each cell as log2(counts per million + 1) of its sample; 0 in a sample without counts."""
    sizes = cells.groupBy("sample_id").agg(F.sum("read_count").alias("size"))
    share = F.when(F.col("size") > 0, 1e6 * F.col("value") / F.col("size")).otherwise(0.0)
    return cells.join(sizes, "sample_id").select("experiment_id", "gene_id", "sample_id", F.log2(share + 1).alias("value"))


def treatment_change(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean values of treated and untreated samples per gene, their difference and its two-sample t value.

    Counts are corrected for each sample's total.  Whether values vary is
    decided by their smallest and largest, not by a rounded variance.
    """
    treatments = clean_samples(samples).where("known_dex").select("sample_id", "dex")
    values = sized_values(cells.where("read_count >= 0")).join(treatments, "sample_id")
    stats, spread = [], []
    for side in ("trt", "untrt"):
        value = F.when(F.col("dex") == side, F.col("value"))
        varies = F.min(value) < F.max(value)
        stats += [F.count(value).alias(f"n_{side}"), F.avg(value).alias(f"mean_{side}")]
        spread += [F.when(varies, F.var_samp(value)).otherwise(0.0).alias(f"var_{side}")]
    found = values.groupBy("experiment_id", "gene_id").agg(*stats, *spread)
    change = F.col("mean_trt") - F.col("mean_untrt")
    error = F.sqrt(F.col("var_trt") / F.col("n_trt") + F.col("var_untrt") / F.col("n_untrt"))
    enough = (F.col("n_trt") >= 2) & (F.col("n_untrt") >= 2)
    return found.select(
        "experiment_id", "gene_id", "n_trt", "n_untrt", "mean_trt", "mean_untrt", change.alias("log_fold_change"),
        F.when(enough & (F.greatest("var_trt", "var_untrt") > 0), change / error).alias("t"))


def write_cells(counts: DataFrame, samples: DataFrame, out: str) -> DataFrame:
    """Valid cells partitioned by experiment to ``<out>/cells``; rejects with a reason to ``<out>/quarantine``."""
    cells = valid_cells(counts, samples).select("experiment_id", "gene_id", "sample_id", "value")
    replace_table(cells, f"{out}/cells", ["experiment_id"])
    replace_table(rejected_cells(counts, samples), f"{out}/quarantine")
    return read_like(cells, f"{out}/cells")


def write_heatmap(table: DataFrame, path: str) -> DataFrame:
    """The heatmap table, one folder per experiment, rows ordered by gene rank and column position."""
    ordered = table.repartitionByRange("experiment_id", "gene_rank", "col_pos").sortWithinPartitions(
        "experiment_id", "gene_rank", "col_pos"
    )
    ordered.write.mode("overwrite").partitionBy("experiment_id").parquet(path)
    return read_like(table, path)


def write_wide_csv(wide: DataFrame, path: str) -> None:
    """One R-style labelled CSV per experiment: a header of sample ids, then one labelled row per gene.

    Values are the aligned counts in R's text form (``NA`` for a missing cell);
    the header row is built from the experiment's own sample list.
    """
    values = F.concat_ws(",", F.transform("values", lambda v: r_text(v, "double")))
    label = F.concat(F.lit('"'), F.regexp_replace("label", '"', '""'), F.lit('"'))
    body = wide.select("experiment_id", F.lit(1).alias("_seq"), "gene_id", F.concat_ws(",", label, values).alias("line"))
    names = F.transform("sample_ids", lambda s: F.concat(F.lit('"'), s, F.lit('"')))
    head = wide.groupBy("experiment_id").agg(F.first("sample_ids").alias("sample_ids")).select(
        "experiment_id", F.lit(0).alias("_seq"), F.lit(None).cast("string").alias("gene_id"),
        F.concat_ws(",", F.lit('""'), F.array_join(names, ",")).alias("line"),
    )
    keys = ["experiment_id", "_seq", "gene_id"]
    rows = body.unionByName(head).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows.select("experiment_id", "line").write.mode("overwrite").partitionBy("experiment_id").text(path)


# ---------------------------------------------------------------- jobs


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return valid_cells(t.expression_counts, t.expression_samples)


def load_expression_cells(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid count cells of every experiment (counted cells of known samples), value as a double.

    Stores them by experiment, and rejected ones with a reason, in the folders
    ``cells`` and ``quarantine`` of ``out``.
    """
    t = Tables(spark, folder)
    return write_cells(t.expression_counts, t.expression_samples, out or fresh_work_path(spark, "expression"))


def gene_count_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean raw count per gene and experiment, with the number of cells."""
    return gene_means(_cells(spark, folder))


def gene_count_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median raw count per gene and experiment (mean of the middle two for an even count)."""
    return gene_medians(_cells(spark, folder))


def gene_low_medians(spark: SparkSession, folder: str) -> DataFrame:
    """A hand-written median per gene and experiment with its even and odd branches swapped, kept as a defined statistic."""
    return low_median(_cells(spark, folder), ["experiment_id", "gene_id"], "value", "low_median")


def gene_count_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample variance (n - 1) of raw counts per gene and experiment, exact for integer counts."""
    return gene_variances(_cells(spark, folder))


def sample_count_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median raw count per sample, over all of its genes."""
    return sample_stats(_cells(spark, folder))


def max_mean_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment, the highest gene mean and every gene that reaches it (ties kept)."""
    means = gene_means(_cells(spark, folder))
    return rows_at_max(means, ["experiment_id"], "mean", "max_mean").select("experiment_id", "gene_id", "max_mean")


def top_variable_genes(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty genes with the highest raw-count variance per experiment, ranked (ties by gene id)."""
    return top_variable(_cells(spark, folder))


def log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid cell as log2(count + 1), the scale the heatmap shows."""
    return log_cells(_cells(spark, folder))


def zscore_top_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Row-scaled log values of each experiment's top fifty variable genes (null for a constant row)."""
    return top_gene_zscores(_cells(spark, folder)).select("experiment_id", "gene_id", "sample_id", "z")


def expression_heatmap_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The heatmap's numbers: top genes labelled, logged and scaled, with sample annotations and column order.

    Stored at ``out``, one folder per experiment.
    """
    t = Tables(spark, folder)
    table = heatmap_cells(valid_cells(t.expression_counts, t.expression_samples), t.expression_samples, t.gene_catalog)
    return write_heatmap(table, out or fresh_work_path(spark, "heatmap"))


def sample_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each experiment's samples ordered by treatment, then cell line, stably (the heatmap's columns)."""
    return ordered_samples(Tables(spark, folder).expression_samples)


def sample_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance between each pair of an experiment's samples over the log values of their shared genes."""
    return sample_pair_distances(_cells(spark, folder))


def top_gene_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distances between each experiment's top fifty genes over their row-scaled values."""
    t = Tables(spark, folder)
    return top_gene_pair_distances(valid_cells(t.expression_counts, t.expression_samples), t.expression_samples)


def gene_linkage_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-linkage merge heights of each experiment's top genes (the heatmap's row clustering)."""
    t = Tables(spark, folder)
    return linkage_heights(valid_cells(t.expression_counts, t.expression_samples), t.expression_samples, "gene")


def sample_linkage_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-linkage merge heights of each experiment's samples over the scaled top-gene values (column clustering)."""
    t = Tables(spark, folder)
    return linkage_heights(valid_cells(t.expression_counts, t.expression_samples), t.expression_samples, "sample")


def heatmap_cluster_order(spark: SparkSession, folder: str) -> DataFrame:
    """Dendrogram leaf order of each experiment's top genes and samples, for drawing the clustered heatmap."""
    t = Tables(spark, folder)
    return cluster_order(valid_cells(t.expression_counts, t.expression_samples), t.expression_samples)


def clean_sample_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The sample sheet with clean treatment and cell values and a unique readable label per sample."""
    return clean_samples(Tables(spark, folder).expression_samples)


def expression_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each experiment as a wide matrix: one row per gene with its label and counts aligned to the ordered sample ids."""
    t = Tables(spark, folder)
    return wide_matrix(valid_cells(t.expression_counts, t.expression_samples), t.expression_samples, t.gene_catalog)


def approx_gene_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median raw count per gene and experiment (bounded rank error), for very large experiments."""
    return approx_medians(_cells(spark, folder))


def treatment_expression_change(spark: SparkSession, folder: str) -> DataFrame:
    """How each gene's expression differs between treated and untreated samples of an experiment."""
    return treatment_change(_cells(spark, folder), Tables(spark, folder).expression_samples)
