-- Sample position per experiment by dex, cell, pos, sample id; nulls last.
SELECT experiment_id, sample_id,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY dex NULLS LAST, cell NULLS LAST, pos NULLS LAST, sample_id) AS INTEGER) AS col_pos,
       dex, cell
FROM expression_samples
