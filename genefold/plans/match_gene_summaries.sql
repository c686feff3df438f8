-- Up to twenty summary records per gene by symbol and species name, lowest (rank, entrez_id) first.
WITH g AS (
    SELECT ensembl_id, gene_symbol, upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog WHERE gene_symbol IS NOT NULL AND organism IS NOT NULL
),
m AS (
    SELECT g.ensembl_id, s.*, row_number() OVER (PARTITION BY g.ensembl_id ORDER BY s.rank, s.entrez_id) AS rn
    FROM g JOIN summary_catalog s ON s.gene_symbol = g.gene_symbol AND s.organism = g.species
)
SELECT ensembl_id, entrez_id, gene_symbol, organism, taxon_id, chromosome, start, "end", weight, summary, rank
FROM m WHERE rn <= 20
