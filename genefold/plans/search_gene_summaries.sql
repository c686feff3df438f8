-- Human records whose summary has the whole word 'kinase': first twenty by (rank, entrez_id) and the total.
WITH h AS (
    SELECT entrez_id, rank FROM summary_catalog
    WHERE lower(organism) = 'homo sapiens' AND regexp_matches(lower(summary), '(^|[^\pL\pN])kinase([^\pL\pN]|$)')
)
SELECT entrez_id, rank, (SELECT count(*) FROM h) AS total FROM h ORDER BY rank, entrez_id LIMIT 20
