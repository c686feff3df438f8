-- log2(count + 1) of every valid cell.
SELECT s.experiment_id, c.gene_id, c.sample_id, log2(c.read_count + 1) AS value
FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
WHERE c.read_count IS NOT NULL
