-- Domain rows of the latest usable domain payload per (gene, protein).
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
           unnest(from_json(body, '{"results":[{"metadata":{"accession":"VARCHAR","name":"VARCHAR","type":"VARCHAR","go_terms":[{"identifier":"VARCHAR"}]}}]}').results) AS r
    FROM cur WHERE NOT (body IS NULL OR regexp_replace(body, '\s', '', 'g') = '')
),
entries AS (
    SELECT gene_key, record_key, r.metadata.accession AS acc, r.metadata.name AS nm, r.metadata.type AS tp,
           CASE WHEN len(r.metadata.go_terms) > 0 THEN list_transform(r.metadata.go_terms, lambda x: x.identifier)
                ELSE [NULL::VARCHAR] END AS gos
    FROM parsed
)
SELECT DISTINCT gene_key AS ensembl_id, record_key AS uniprot_id, acc AS interpro_id, nm AS interpro_name,
       tp AS interpro_type, unnest(gos) AS go_id
FROM entries
UNION
SELECT gene_key, record_key, NULL, NULL, NULL, NULL FROM cur WHERE body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
