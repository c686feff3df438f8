-- Human protein-coding and lncRNA genes on X, Y or MT; unique attribute rows.
SELECT DISTINCT ensembl_id, gene_symbol, chromosome, start, "end", gene_type
FROM gene_catalog
WHERE dataset = 'hsapiens_gene_ensembl' AND chromosome IN ('X', 'Y', 'MT') AND gene_type IN ('protein_coding', 'lncRNA')
