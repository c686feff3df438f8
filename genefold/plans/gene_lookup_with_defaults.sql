-- Run genes with 'N/A' for missing text and 'Not found' for ids the catalog lacks.
WITH k AS (
    SELECT DISTINCT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS ensembl_id FROM gene_requests
)
SELECT k.run_id, k.ensembl_id, CASE WHEN c.ensembl_id IS NULL THEN 'Not found' ELSE k.ensembl_id END AS found,
       coalesce(c.gene_symbol, 'N/A') AS gene_symbol, coalesce(c.organism, 'N/A') AS organism,
       coalesce(c.description, 'N/A') AS description, coalesce(c.gene_type, 'N/A') AS gene_type,
       coalesce(c.chromosome, 'N/A') AS chromosome
FROM k LEFT JOIN gene_catalog c ON c.ensembl_id = k.ensembl_id
WHERE k.ensembl_id IS NOT NULL AND k.ensembl_id <> ''
