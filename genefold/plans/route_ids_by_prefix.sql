-- Dataset and organism from the first matching id prefix rule.
WITH n AS (
    SELECT request_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS normalized_id FROM gene_requests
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
    SELECT n.request_id, n.normalized_id, r.dataset, r.organism,
           row_number() OVER (PARTITION BY n.request_id ORDER BY r.ord) AS rn
    FROM n LEFT JOIN rules r ON starts_with(n.normalized_id, r.prefix)
)
SELECT request_id, normalized_id, dataset, organism FROM m WHERE rn = 1
