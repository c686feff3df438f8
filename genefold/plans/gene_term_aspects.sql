-- Sorted GO ids and names by aspect per catalog gene with terms.
WITH terms AS (
    SELECT DISTINCT l.ensembl_id, l.go_id, t.go_name, t.go_aspect
    FROM term_links l
    JOIN gene_catalog c ON c.ensembl_id = l.ensembl_id AND c.dataset = l.dataset AND c.organism IS NOT NULL
    JOIN term_catalog t ON t.go_id = l.go_id
    WHERE l.go_id <> ''
),
ids AS (SELECT ensembl_id, list(DISTINCT go_id ORDER BY go_id) AS go_id FROM terms GROUP BY ensembl_id),
names AS (
    SELECT ensembl_id, go_aspect, list(go_name ORDER BY lower(go_name), go_name) AS names
    FROM (SELECT DISTINCT ensembl_id, go_aspect, go_name FROM terms WHERE go_name IS NOT NULL) GROUP BY ensembl_id, go_aspect
)
SELECT i.ensembl_id, i.go_id,
       (SELECT names FROM names n WHERE n.ensembl_id = i.ensembl_id AND n.go_aspect = 'molecular_function') AS molecular_function,
       (SELECT names FROM names n WHERE n.ensembl_id = i.ensembl_id AND n.go_aspect = 'biological_process') AS biological_process,
       (SELECT names FROM names n WHERE n.ensembl_id = i.ensembl_id AND n.go_aspect = 'cellular_component') AS cellular_component
FROM ids i
