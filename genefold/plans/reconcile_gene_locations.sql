-- Best summary record's symbol and location per gene, catalog values where it has none.
WITH g AS (
    SELECT *, upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog
),
m AS (
    SELECT g.ensembl_id, s.entrez_id, s.gene_symbol, s.chromosome, s.start, s."end",
           row_number() OVER (PARTITION BY g.ensembl_id ORDER BY s.rank, s.entrez_id) AS rn
    FROM g JOIN summary_catalog s ON s.gene_symbol = g.gene_symbol AND s.organism = g.species
)
SELECT g.ensembl_id, m.entrez_id, coalesce(m.gene_symbol, g.gene_symbol) AS gene_symbol, g.species AS organism,
       coalesce(m.chromosome, g.chromosome) AS chromosome, coalesce(m.start, g.start) AS start,
       coalesce(m."end", g."end") AS "end"
FROM g LEFT JOIN m ON m.ensembl_id = g.ensembl_id AND m.rn = 1
