-- GO terms of catalog genes within their dataset, resolved against the term catalog.
SELECT DISTINCT l.ensembl_id, l.go_id, t.go_name, t.go_aspect, t.go_definition
FROM term_links l
JOIN gene_catalog c ON c.ensembl_id = l.ensembl_id AND c.dataset = l.dataset AND c.organism IS NOT NULL
JOIN term_catalog t ON t.go_id = l.go_id
WHERE l.go_id <> ''
