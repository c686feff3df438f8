-- Genes whose chromosome contains GL<digits> or MT anywhere.
SELECT ensembl_id, gene_symbol, chromosome FROM gene_catalog WHERE regexp_matches(chromosome, 'GL[0-9]+|MT')
