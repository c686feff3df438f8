-- Distinct link triples with an empty or unknown term, or a gene missing from its dataset's catalog.
WITH tr AS (
    SELECT dataset, ensembl_id, go_id, count(*) AS links FROM term_links GROUP BY dataset, ensembl_id, go_id
),
f AS (
    SELECT tr.*,
           tr.go_id IS NULL OR tr.go_id = '' OR NOT EXISTS (SELECT 1 FROM term_catalog t WHERE t.go_id = tr.go_id) AS unknown_term,
           NOT EXISTS (SELECT 1 FROM gene_catalog g WHERE g.ensembl_id = tr.ensembl_id AND g.dataset = tr.dataset) AS unknown_gene
    FROM tr
)
SELECT dataset, ensembl_id, go_id, unknown_term, unknown_gene, links FROM f WHERE unknown_term OR unknown_gene
