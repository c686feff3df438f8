-- Per experiment and gene over valid cells: count(*) AS n, avg(c.read_count) AS mean.
SELECT s.experiment_id, c.gene_id, count(*) AS n, avg(c.read_count) AS mean
FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
WHERE c.read_count IS NOT NULL
GROUP BY s.experiment_id, c.gene_id
