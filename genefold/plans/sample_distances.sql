-- Distance between each pair of an experiment's samples over the log values of genes present in both.
WITH l AS (
    SELECT s.experiment_id, c.gene_id, c.sample_id, log2(c.read_count + 1) AS x
    FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
    WHERE c.read_count IS NOT NULL
)
SELECT a.experiment_id, a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS genes, sqrt(sum((a.x - b.x) ^ 2)) AS distance
FROM l a JOIN l b ON b.experiment_id = a.experiment_id AND b.gene_id = a.gene_id AND a.sample_id < b.sample_id
GROUP BY 1, 2, 3
