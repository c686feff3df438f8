-- Mean and exact median count per sample over its valid cells.
SELECT s.experiment_id, c.sample_id, count(*) AS n, avg(c.read_count) AS mean, median(c.read_count) AS median
FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
WHERE c.read_count IS NOT NULL
GROUP BY s.experiment_id, c.sample_id
