-- Integration report per run and requested gene, written independently of the
-- DataFrame plan: terms LEFT-UNION-RIGHT domains on (gene, GO id), gene
-- attributes joined on, lists built with ordered list aggregates.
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
joined AS (
    SELECT t.ensembl_id, d.uniprot_id, d.interpro_id, d.interpro_name, d.interpro_type, t.go_id, t.go_name, t.go_aspect
    FROM terms t LEFT JOIN domains d ON t.ensembl_id = d.ensembl_id AND t.go_id = d.go_id
    UNION
    SELECT d.ensembl_id, d.uniprot_id, d.interpro_id, d.interpro_name, d.interpro_type, t.go_id, t.go_name, t.go_aspect
    FROM terms t RIGHT JOIN domains d ON t.ensembl_id = d.ensembl_id AND t.go_id = d.go_id
),
v AS (
    SELECT DISTINCT ensembl_id, 'uniprot_id' AS col, uniprot_id AS val, uniprot_id AS k FROM joined WHERE uniprot_id IS NOT NULL
    UNION SELECT DISTINCT ensembl_id, 'interpro_id', interpro_id, interpro_id FROM joined WHERE interpro_id IS NOT NULL
    UNION SELECT DISTINCT ensembl_id, 'go_id', go_id, go_id FROM joined WHERE go_id IS NOT NULL
    UNION SELECT DISTINCT ensembl_id, go_aspect, go_name, go_name FROM joined
          WHERE go_name IS NOT NULL AND go_aspect IN ('molecular_function', 'biological_process', 'cellular_component')
    UNION SELECT DISTINCT ensembl_id, 'protein_domain_family', interpro_name, interpro_name FROM joined
          WHERE interpro_name IS NOT NULL AND interpro_type IN ('domain', 'family')
    UNION SELECT DISTINCT ensembl_id, 'all_interpro_features', interpro_name || '(' || interpro_type || ')', interpro_name
          FROM joined WHERE interpro_name IS NOT NULL AND interpro_type IS NOT NULL
),
lists AS (
    SELECT ensembl_id, col, list(val ORDER BY lower(k), val) AS vals FROM v GROUP BY ensembl_id, col
),
wide AS (
    SELECT ensembl_id,
           max(CASE WHEN col = 'uniprot_id' THEN vals END) AS uniprot_id,
           max(CASE WHEN col = 'interpro_id' THEN vals END) AS interpro_id,
           max(CASE WHEN col = 'go_id' THEN vals END) AS go_id,
           max(CASE WHEN col = 'molecular_function' THEN vals END) AS molecular_function,
           max(CASE WHEN col = 'biological_process' THEN vals END) AS biological_process,
           max(CASE WHEN col = 'cellular_component' THEN vals END) AS cellular_component,
           max(CASE WHEN col = 'protein_domain_family' THEN vals END) AS protein_domain_family,
           max(CASE WHEN col = 'all_interpro_features' THEN vals END) AS all_interpro_features
    FROM lists GROUP BY ensembl_id
)
SELECT g.run_id, g.pos, g.ensembl_id, g.gene_symbol, g.organism, g.description, g.gene_type,
       w.uniprot_id, w.interpro_id, w.go_id, w.molecular_function, w.biological_process, w.cellular_component,
       w.protein_domain_family, w.all_interpro_features, g.chromosome, g.strand, g.start, g."end"
FROM genes g LEFT JOIN wide w ON w.ensembl_id = g.ensembl_id
