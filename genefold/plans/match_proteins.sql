-- Last-ranked protein hit per catalog gene by symbol and species name.
WITH g AS (
    SELECT ensembl_id, gene_symbol, upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog WHERE gene_symbol IS NOT NULL AND organism IS NOT NULL
),
m AS (
    SELECT g.ensembl_id, g.gene_symbol, p.organism, p.uniprot_id, p.rank,
           row_number() OVER (PARTITION BY g.ensembl_id ORDER BY p.rank DESC, p.uniprot_id DESC) AS rn
    FROM g JOIN protein_catalog p ON p.gene_symbol = g.gene_symbol AND p.organism = g.species
)
SELECT ensembl_id, gene_symbol, organism, uniprot_id, rank FROM m WHERE rn = 1
