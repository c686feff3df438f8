-- Valid count cells: a count and a known sample; value as a double.
SELECT s.experiment_id, c.gene_id, c.sample_id, CAST(c.read_count AS DOUBLE) AS value
FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
WHERE c.read_count IS NOT NULL
