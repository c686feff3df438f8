-- Latest usable payload per (source, gene_key, record_key) with the count of all its rows.
WITH flagged AS (
    SELECT *,
           body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
           OR (json_valid(body) AND try(json_type(body)) = 'OBJECT'
               AND NOT try(list_contains(json_keys(body), 'error'))) AS ok,
           count(*) OVER (PARTITION BY source, gene_key, record_key) AS versions
    FROM raw_payloads
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, gene_key, record_key
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM flagged WHERE ok
)
SELECT source, gene_key, record_key, payload_id, fetched_at, body, versions FROM ranked WHERE rn = 1
