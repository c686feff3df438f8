-- Requested ids per run, routed by the first matching id prefix rule, looked up in that dataset only.
WITH k AS (
    SELECT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS ensembl_id, min(pos) AS pos
    FROM gene_requests GROUP BY ALL
),
rules(ord, prefix, dataset, organism) AS (VALUES
    (1, 'ENSG', 'hsapiens_gene_ensembl', 'Homo sapiens'),
    (2, 'ENSMUSG', 'mmusculus_gene_ensembl', 'Mus musculus'),
    (3, 'ENSDARG', 'drerio_gene_ensembl', 'Danio rerio'),
    (4, 'ENSXETG', 'xtropicalis_gene_ensembl', 'Xenopus tropicalis'),
    (5, 'ENSGALG', 'ggallus_gene_ensembl', 'Gallus gallus'),
    (6, 'ENSBTAG', 'btaurus_gene_ensembl', 'Bos taurus'),
    (7, 'ENSRNOG', 'rnorvegicus_gene_ensembl', 'Rattus norvegicus'),
    (8, 'ENSOARG', 'oaries_gene_ensembl', 'Ovis aries'),
    (9, 'ENSCSAG', 'cfamiliaris_gene_ensembl', 'Canis familiaris')
),
m AS (
    SELECT k.run_id, k.pos, k.ensembl_id, r.dataset, r.organism,
           row_number() OVER (PARTITION BY k.run_id, k.ensembl_id ORDER BY r.ord) AS rn
    FROM k JOIN rules r ON starts_with(k.ensembl_id, r.prefix)
    WHERE k.ensembl_id IS NOT NULL AND k.ensembl_id <> ''
)
SELECT m.run_id, m.pos, m.ensembl_id, c.gene_symbol, c.chromosome, c.description, c.start, c."end", m.dataset, m.organism
FROM m JOIN gene_catalog c ON c.ensembl_id = m.ensembl_id AND c.dataset = m.dataset
WHERE m.rn = 1
