-- Typed gene rows from the latest JSON-object, error-free gene payload per gene.
WITH ranked AS (
    SELECT gene_key, body,
           row_number() OVER (PARTITION BY gene_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM raw_payloads
    WHERE source = 'ensembl' AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
      AND NOT try(list_contains(json_keys(body), 'error'))
),
g AS (
    SELECT gene_key, from_json(body, '{"id":"VARCHAR","display_name":"VARCHAR","species":"VARCHAR","description":"VARCHAR","biotype":"VARCHAR","seq_region_name":"VARCHAR","strand":"VARCHAR","start":"VARCHAR","end":"VARCHAR"}') AS j
    FROM ranked WHERE rn = 1
)
SELECT gene_key, coalesce(j.id, gene_key) AS ensembl_id, j.display_name AS gene_symbol, j.species AS organism,
       j.description AS description, j.biotype AS gene_type, j.seq_region_name AS chromosome,
       TRY_CAST(j.strand AS INTEGER) AS strand, TRY_CAST(j.start AS BIGINT) AS start, TRY_CAST(j."end" AS BIGINT) AS "end"
FROM g
