-- Symbols unique per organism: every repeat after the first (by ensembl_id) gets '_b'.
SELECT ensembl_id, organism, gene_symbol,
       CASE WHEN row_number() OVER (PARTITION BY organism, gene_symbol ORDER BY ensembl_id) = 1 THEN gene_symbol
            ELSE gene_symbol || '_b' END AS label
FROM gene_catalog WHERE gene_symbol IS NOT NULL
