-- Distances between each experiment's top genes over z values (null or missing cells as 0).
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
    SELECT l.experiment_id, l.gene_id, l.sample_id, coalesce(CASE WHEN st.sd > 0 THEN (l.x - st.m) / st.sd END, 0) AS z
    FROM l JOIN st ON st.experiment_id = l.experiment_id AND st.gene_id = l.gene_id
),
smp AS (SELECT DISTINCT experiment_id, sample_id FROM zz),
grid AS (
    SELECT t.experiment_id, t.gene_id, s.sample_id, coalesce(zz.z, 0) AS z
    FROM top t JOIN smp s ON s.experiment_id = t.experiment_id
    LEFT JOIN zz ON zz.experiment_id = t.experiment_id AND zz.gene_id = t.gene_id AND zz.sample_id = s.sample_id
)
SELECT a.experiment_id, a.gene_id AS gene_a, b.gene_id AS gene_b, sqrt(sum((a.z - b.z) ^ 2)) AS distance
FROM grid a JOIN grid b ON b.experiment_id = a.experiment_id AND b.sample_id = a.sample_id AND a.gene_id < b.gene_id
GROUP BY 1, 2, 3
