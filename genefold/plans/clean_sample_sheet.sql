-- Clean treatment and cell values, and a numbered label per sample.
WITH c AS (
    SELECT sample_id, experiment_id, pos, nullif(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '') AS cell,
           lower(regexp_replace(dex, '^\s+|\s+$', '', 'g')) AS dex, cell AS old_cell, dex AS old_dex
    FROM expression_samples
),
n AS (SELECT *, coalesce(dex, 'NA') || '_' || coalesce(cell, 'NA') AS name FROM c)
SELECT sample_id, experiment_id, pos, cell, dex, coalesce(dex IN ('trt', 'untrt'), false) AS known_dex,
       dex IS DISTINCT FROM old_dex OR cell IS DISTINCT FROM old_cell AS changed,
       name || '_' || row_number() OVER (PARTITION BY experiment_id, name ORDER BY pos NULLS FIRST, sample_id NULLS FIRST) AS label
FROM n
