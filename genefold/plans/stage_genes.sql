-- One row per run and distinct non-empty normalised id, with catalog attributes or nulls.
WITH k AS (
    SELECT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS ensembl_id, pos FROM gene_requests
)
SELECT k.run_id, min(k.pos) AS pos, k.ensembl_id, any_value(c.gene_symbol) AS gene_symbol, any_value(c.organism) AS organism,
       any_value(c.description) AS description, any_value(c.gene_type) AS gene_type, any_value(c.chromosome) AS chromosome,
       any_value(c.strand) AS strand, any_value(c.start) AS start, any_value(c."end") AS "end"
FROM k LEFT JOIN gene_catalog c ON c.ensembl_id = k.ensembl_id
WHERE k.ensembl_id IS NOT NULL AND k.ensembl_id <> ''
GROUP BY k.run_id, k.ensembl_id
