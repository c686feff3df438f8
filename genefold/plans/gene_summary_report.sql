-- Summary report: distinct (gene, protein, entry, term-side GO id) rows per run, written as
-- terms LEFT-UNION-RIGHT domains; unannotated genes that are protein-coding or untyped dropped.
WITH req AS (
    SELECT run_id, pos, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS nid
    FROM gene_requests
),
keys AS (
    SELECT run_id, nid AS ensembl_id, min(pos) AS pos
    FROM req WHERE nid IS NOT NULL AND nid <> '' GROUP BY run_id, nid
),
genes AS (
    SELECT k.run_id, k.pos, k.ensembl_id, c.gene_symbol, c.organism, c.description, c.gene_type,
           c.chromosome, c.strand, c.start, c."end"
    FROM keys k LEFT JOIN gene_catalog c ON c.ensembl_id = k.ensembl_id
),
terms AS (
    SELECT DISTINCT l.ensembl_id, l.go_id, t.go_name, t.go_aspect
    FROM term_links l
    JOIN gene_catalog c ON c.ensembl_id = l.ensembl_id AND c.dataset = l.dataset AND c.organism IS NOT NULL
    JOIN term_catalog t ON t.go_id = l.go_id
    WHERE l.go_id <> ''
),
ranked AS (
    SELECT gene_key, record_key, body,
           row_number() OVER (PARTITION BY gene_key, record_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM raw_payloads
    WHERE source = 'interpro'
      AND (body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
           OR (json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error')))
),
cur AS (SELECT gene_key, record_key, body FROM ranked WHERE rn = 1),
parsed AS (
    SELECT gene_key, record_key,
           unnest(from_json(body, '{"results":[{"metadata":{"accession":"VARCHAR","name":"VARCHAR","type":"VARCHAR","go_terms":[{"identifier":"VARCHAR"}]}}]}').results) AS r
    FROM cur WHERE NOT (body IS NULL OR regexp_replace(body, '\s', '', 'g') = '')
),
entries AS (
    SELECT gene_key, record_key, r.metadata.accession AS acc, r.metadata.name AS nm, r.metadata.type AS tp,
           CASE WHEN len(r.metadata.go_terms) > 0 THEN list_transform(r.metadata.go_terms, lambda x: x.identifier)
                ELSE [NULL::VARCHAR] END AS gos
    FROM parsed
),
domains AS (
    SELECT DISTINCT gene_key AS ensembl_id, record_key AS uniprot_id, acc AS interpro_id, nm AS interpro_name,
           tp AS interpro_type, unnest(gos) AS go_id
    FROM entries
    UNION
    SELECT gene_key, record_key, NULL, NULL, NULL, NULL
    FROM cur WHERE body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
),
combined AS (
    SELECT t.ensembl_id, d.uniprot_id, d.interpro_id, t.go_id
    FROM terms t LEFT JOIN domains d ON t.ensembl_id = d.ensembl_id AND t.go_id = d.go_id
    UNION
    SELECT d.ensembl_id, d.uniprot_id, d.interpro_id, t.go_id
    FROM terms t RIGHT JOIN domains d ON t.ensembl_id = d.ensembl_id AND t.go_id = d.go_id
)
SELECT DISTINCT g.run_id, g.pos, g.ensembl_id, g.gene_symbol, g.organism, g.gene_type, c.uniprot_id, c.interpro_id, c.go_id
FROM genes g LEFT JOIN combined c ON c.ensembl_id = g.ensembl_id
WHERE NOT (coalesce(g.gene_type = 'protein_coding', true) AND c.uniprot_id IS NULL AND c.interpro_id IS NULL)
