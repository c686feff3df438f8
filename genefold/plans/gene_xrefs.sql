-- Entrez and Swiss-Prot references per catalog gene in long form; genes without both kinds get one null row.
WITH g AS (
    SELECT ensembl_id, gene_symbol,
           upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog WHERE gene_symbol IS NOT NULL AND organism IS NOT NULL
),
s AS (
    SELECT entrez_id, gene_symbol, organism,
           row_number() OVER (PARTITION BY gene_symbol, organism ORDER BY rank, entrez_id) AS rn
    FROM summary_catalog WHERE gene_symbol IS NOT NULL
),
refs AS (
    SELECT g.ensembl_id, 'EntrezGene' AS xref_db, s.entrez_id AS xref_id
    FROM g JOIN s ON s.gene_symbol = g.gene_symbol AND s.organism = g.species WHERE s.rn <= 20
    UNION
    SELECT g.ensembl_id, 'Swiss-Prot', p.uniprot_id
    FROM g JOIN protein_catalog p ON p.gene_symbol = g.gene_symbol AND p.organism = g.species
    WHERE p.entry_type LIKE '%Swiss-Prot%'
),
complete AS (
    SELECT ensembl_id FROM refs GROUP BY ensembl_id HAVING count(DISTINCT xref_db) = 2
)
SELECT c.ensembl_id,
       lower(substr(split_part(replace(c.organism, ' ', '_'), '_', 1), 1, 1)
             || string_split(replace(c.organism, ' ', '_'), '_')[len(string_split(replace(c.organism, ' ', '_'), '_'))])
           || '_gene_ensembl' AS mart_dataset,
       r.xref_db, r.xref_id
FROM gene_catalog c
LEFT JOIN (SELECT * FROM refs WHERE ensembl_id IN (SELECT ensembl_id FROM complete)) r ON r.ensembl_id = c.ensembl_id
