-- Validation status of each payload: empty, one JSON object, or unreadable.
SELECT payload_id, source, gene_key, record_key, fetched_at,
       CASE WHEN body IS NULL OR regexp_replace(body, '\s', '', 'g') = '' THEN 'empty'
            WHEN json_valid(body) AND try(json_type(body)) = 'OBJECT' THEN 'object'
            ELSE 'unreadable' END AS status,
       COALESCE(json_valid(body) AND try(json_type(body)) = 'OBJECT'
                AND try(list_contains(json_keys(body), 'error')), false) AS has_error
FROM raw_payloads
