-- Links and distinct genes per GO term with its name and aspect.
SELECT l.go_id, t.go_name, t.go_aspect, count(*) AS links, count(DISTINCT l.ensembl_id) AS genes
FROM term_links l LEFT JOIN term_catalog t ON t.go_id = l.go_id
WHERE l.go_id IS NOT NULL AND l.go_id <> ''
GROUP BY l.go_id, t.go_name, t.go_aspect
