-- Heatmap cells: top genes with rank, label, log value, z, sample annotations and order.
WITH cells AS (
    SELECT s.experiment_id, c.gene_id, c.sample_id, c.read_count
    FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
    WHERE c.read_count IS NOT NULL
),
v AS (
    SELECT experiment_id, gene_id,
           CAST(count(*) * sum(CAST(read_count AS HUGEINT) * read_count) - sum(CAST(read_count AS HUGEINT)) ^ 2 AS DOUBLE)
           / CAST(count(*) * (count(*) - 1) AS DOUBLE) AS variance
    FROM cells GROUP BY 1, 2 HAVING count(*) >= 2
),
top AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY variance DESC, gene_id) AS rank FROM v)
    WHERE rank <= 50
),
l AS (
    SELECT c.experiment_id, c.gene_id, c.sample_id, log2(c.read_count + 1) AS x
    FROM cells c JOIN top t ON t.experiment_id = c.experiment_id AND t.gene_id = c.gene_id
),
st AS (SELECT experiment_id, gene_id, avg(x) AS m, stddev_samp(x) AS sd FROM l GROUP BY 1, 2),
zz AS (
    SELECT l.experiment_id, l.gene_id, l.sample_id, l.x, CASE WHEN st.sd > 0 THEN (l.x - st.m) / st.sd END AS z
    FROM l JOIN st ON st.experiment_id = l.experiment_id AND st.gene_id = l.gene_id
),
so AS (
    SELECT sample_id, cell, dex,
           CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY dex NULLS LAST, cell NULLS LAST, pos NULLS LAST, sample_id) AS INTEGER) AS col_pos
    FROM expression_samples
)
SELECT zz.experiment_id, CAST(t.rank AS INTEGER) AS gene_rank, zz.gene_id,
       CASE WHEN g.gene_symbol IS NULL THEN zz.gene_id ELSE g.gene_symbol || ' / ' || zz.gene_id END AS label,
       zz.sample_id, so.col_pos, so.cell, so.dex, zz.x AS log_value, zz.z
FROM zz JOIN top t ON t.experiment_id = zz.experiment_id AND t.gene_id = zz.gene_id
LEFT JOIN gene_catalog g ON g.ensembl_id = zz.gene_id
LEFT JOIN so ON so.sample_id = zz.sample_id
