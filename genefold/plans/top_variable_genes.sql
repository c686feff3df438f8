-- Fifty genes with the highest raw-count variance per experiment, ties by gene id.
WITH v AS (
    SELECT s.experiment_id, c.gene_id,
           CAST(count(*) * sum(CAST(c.read_count AS HUGEINT) * c.read_count) - sum(CAST(c.read_count AS HUGEINT)) ^ 2 AS DOUBLE)
           / CAST(count(*) * (count(*) - 1) AS DOUBLE) AS variance
    FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
    WHERE c.read_count IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY variance DESC, gene_id) AS rank FROM v)
SELECT experiment_id, CAST(rank AS INTEGER) AS rank, gene_id, variance FROM r WHERE rank <= 50
