-- Genes reaching their experiment's highest mean count.
WITH m AS (
    SELECT s.experiment_id, c.gene_id, sum(c.read_count) / count(*) AS mean
    FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
    WHERE c.read_count IS NOT NULL GROUP BY 1, 2
)
SELECT experiment_id, gene_id, mean AS max_mean FROM m
WHERE mean = (SELECT max(mean) FROM m m2 WHERE m2.experiment_id = m.experiment_id)
