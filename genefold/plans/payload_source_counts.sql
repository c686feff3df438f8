-- Payload rows and distinct (gene, record) keys per source and validation status.
WITH v AS (
    SELECT source, gene_key, record_key,
           CASE WHEN body IS NULL OR regexp_replace(body, '\s', '', 'g') = '' THEN 'empty'
                WHEN json_valid(body) AND try(json_type(body)) = 'OBJECT' THEN 'object'
                ELSE 'unreadable' END AS status
    FROM raw_payloads
)
SELECT source, status, count(*) AS payloads, count(DISTINCT (gene_key, record_key)) AS keys
FROM v GROUP BY source, status
