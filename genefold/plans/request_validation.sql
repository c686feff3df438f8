-- Normalised ids, validity and first valid occurrence per run.
WITH n AS (
    SELECT request_id, run_id, pos, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS normalized_id
    FROM gene_requests
),
v AS (
    SELECT *, coalesce(regexp_full_match(normalized_id, 'ENS[A-Z]*G[0-9]{11}'), false) AS is_valid FROM n
)
SELECT request_id, run_id, pos, normalized_id, is_valid,
       is_valid AND row_number() OVER (PARTITION BY run_id, normalized_id, is_valid ORDER BY pos, request_id) = 1 AS first_pos
FROM v
