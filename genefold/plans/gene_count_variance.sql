-- Sample variance per experiment and gene from exact integer sums.
SELECT s.experiment_id, c.gene_id, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN
           CAST(count(*) * sum(CAST(c.read_count AS HUGEINT) * c.read_count) - sum(CAST(c.read_count AS HUGEINT)) ^ 2 AS DOUBLE)
           / CAST(count(*) * (count(*) - 1) AS DOUBLE) END AS variance
FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
WHERE c.read_count IS NOT NULL
GROUP BY s.experiment_id, c.gene_id
