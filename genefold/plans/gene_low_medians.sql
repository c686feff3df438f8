-- Swapped-parity median: even n gives s[n/2], odd n gives (s[k] + s[k+1]) / 2 with k = n div 2.
WITH v AS (
    SELECT s.experiment_id, c.gene_id, CAST(c.read_count AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY s.experiment_id, c.gene_id ORDER BY c.read_count) AS i,
           count(*) OVER (PARTITION BY s.experiment_id, c.gene_id) AS n
    FROM expression_counts c JOIN expression_samples s ON s.sample_id = c.sample_id
    WHERE c.read_count IS NOT NULL
)
SELECT experiment_id, gene_id, max(n) AS n,
       CASE WHEN max(n) = 1 THEN NULL
            WHEN max(n) % 2 = 0 THEN max(CASE WHEN i = n // 2 THEN x END)
            ELSE avg(CASE WHEN i IN (n // 2, n // 2 + 1) THEN x END) END AS low_median
FROM v GROUP BY experiment_id, gene_id
