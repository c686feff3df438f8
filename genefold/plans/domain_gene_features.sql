-- Sorted proteins, entries, domain/family names and name(type) features per gene with domain rows.
WITH ranked AS (
    SELECT gene_key, record_key, body,
           row_number() OVER (PARTITION BY gene_key, record_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM raw_payloads
    WHERE source = 'interpro'
      AND (body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
           OR (json_valid(body) AND try(json_type(body)) = 'OBJECT' AND NOT try(list_contains(json_keys(body), 'error'))))
),
cur AS (SELECT gene_key, record_key, body FROM ranked WHERE rn = 1),
parsed AS (
    SELECT gene_key, record_key,
           unnest(from_json(body, '{"results":[{"metadata":{"accession":"VARCHAR","name":"VARCHAR","type":"VARCHAR"}}]}').results) AS r
    FROM cur WHERE NOT (body IS NULL OR regexp_replace(body, '\s', '', 'g') = '')
),
d AS (
    SELECT gene_key AS ensembl_id, record_key AS uniprot_id, r.metadata.accession AS interpro_id,
           r.metadata.name AS interpro_name, r.metadata.type AS interpro_type FROM parsed
    UNION ALL
    SELECT gene_key, record_key, NULL, NULL, NULL FROM cur WHERE body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
),
v AS (
    SELECT DISTINCT ensembl_id, 'u' AS col, uniprot_id AS val, uniprot_id AS k FROM d WHERE uniprot_id IS NOT NULL
    UNION SELECT DISTINCT ensembl_id, 'i', interpro_id, interpro_id FROM d WHERE interpro_id IS NOT NULL
    UNION SELECT DISTINCT ensembl_id, 'p', interpro_name, interpro_name FROM d
          WHERE interpro_name IS NOT NULL AND interpro_type IN ('domain', 'family')
    UNION SELECT DISTINCT ensembl_id, 'f', interpro_name || '(' || interpro_type || ')', interpro_name FROM d
          WHERE interpro_name IS NOT NULL AND interpro_type IS NOT NULL
),
l AS (SELECT ensembl_id, col, list(val ORDER BY lower(k), val) AS vals FROM v GROUP BY ensembl_id, col)
SELECT g.ensembl_id,
       max(CASE WHEN col = 'u' THEN vals END) AS uniprot_id,
       max(CASE WHEN col = 'i' THEN vals END) AS interpro_id,
       max(CASE WHEN col = 'p' THEN vals END) AS protein_domain_family,
       max(CASE WHEN col = 'f' THEN vals END) AS features
FROM (SELECT DISTINCT ensembl_id FROM d) g LEFT JOIN l ON l.ensembl_id = g.ensembl_id
GROUP BY g.ensembl_id
