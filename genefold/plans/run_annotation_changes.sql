-- Changed annotation per run: the current payload today against the one at the run's time.
WITH genes AS (
    SELECT DISTINCT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS id
    FROM gene_requests
    WHERE regexp_full_match(upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')), 'ENS[A-Z]*G[0-9]{11}')
),
times AS (SELECT run_id, max(requested_at) AS asked_at FROM gene_requests GROUP BY run_id),
good AS (
    SELECT * FROM raw_payloads
    WHERE body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
       OR (json_valid(body) AND try(json_type(body)) = 'OBJECT' AND NOT try(list_contains(json_keys(body), 'error')))
),
pairs AS (
    SELECT run_id, id AS ensembl_id, asked_at, p.* FROM genes JOIN times USING (run_id) JOIN good p ON p.gene_key = id
),
states AS (
    SELECT run_id, ensembl_id, source, record_key,
           arg_max({'at': fetched_at, 'body': body}, (fetched_at, payload_id)) AS today,
           arg_max({'at': fetched_at, 'body': body}, (fetched_at, payload_id)) FILTER (fetched_at <= asked_at) AS old
    FROM pairs GROUP BY ALL
)
SELECT run_id, ensembl_id, source, record_key, CASE WHEN old IS NULL THEN 'added' ELSE 'changed' END AS change,
       old.at AS then_at, today.at AS now_at
FROM states WHERE old IS NULL OR old.body IS DISTINCT FROM today.body
