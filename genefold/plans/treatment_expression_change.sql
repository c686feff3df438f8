-- Treated against untreated log2 counts per million, with Welch's t value.
WITH cells AS (
    SELECT s.experiment_id, c.gene_id, c.sample_id, c.read_count, lower(regexp_replace(s.dex, '^\s+|\s+$', '', 'g')) AS dex
    FROM expression_counts c JOIN expression_samples s USING (sample_id) WHERE c.read_count >= 0
),
sizes AS (SELECT sample_id, sum(read_count) AS size FROM cells GROUP BY sample_id),
v AS (
    SELECT experiment_id, gene_id, dex, CASE WHEN size > 0 THEN log2(1000000.0 * read_count / size + 1) ELSE 0 END AS x
    FROM cells JOIN sizes USING (sample_id) WHERE dex IN ('trt', 'untrt')
),
g AS (
    SELECT experiment_id, gene_id,
           count(*) FILTER (dex = 'trt') AS n_trt, count(*) FILTER (dex = 'untrt') AS n_untrt,
           avg(x) FILTER (dex = 'trt') AS mean_trt, avg(x) FILTER (dex = 'untrt') AS mean_untrt,
           var_samp(x) FILTER (dex = 'trt') AS vt, var_samp(x) FILTER (dex = 'untrt') AS vu,
           max(x) FILTER (dex = 'trt') > min(x) FILTER (dex = 'trt') OR max(x) FILTER (dex = 'untrt') > min(x) FILTER (dex = 'untrt') AS varies
    FROM v GROUP BY ALL
)
SELECT experiment_id, gene_id, n_trt, n_untrt, mean_trt, mean_untrt, mean_trt - mean_untrt AS log_fold_change,
       CASE WHEN n_trt >= 2 AND n_untrt >= 2 AND varies THEN (mean_trt - mean_untrt) / sqrt(vt / n_trt + vu / n_untrt) END AS t
FROM g
