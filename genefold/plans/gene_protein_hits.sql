-- All protein hits per catalog gene in result order.
WITH g AS (
    SELECT ensembl_id, gene_symbol, upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog
),
h AS (
    SELECT gene_symbol, organism, list(uniprot_id ORDER BY rank NULLS FIRST, uniprot_id) AS ids
    FROM protein_catalog GROUP BY gene_symbol, organism
)
SELECT ensembl_id, coalesce(len(ids), 0) AS hits, ids[1] AS first_id, ids[-1] AS last_id, coalesce(ids, []) AS uniprot_ids
FROM g LEFT JOIN h ON h.gene_symbol = g.gene_symbol AND h.organism = g.species
