-- Per-run totals of requests, distinct valid ids and invalid rows, with first and last request time.
WITH n AS (
    SELECT run_id, requested_at, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS nid FROM gene_requests
),
v AS (SELECT *, coalesce(regexp_full_match(nid, 'ENS[A-Z]*G[0-9]{11}'), false) AS ok FROM n)
SELECT run_id, count(*) AS requests, count(DISTINCT CASE WHEN ok THEN nid END) AS distinct_valid,
       sum(CASE WHEN ok THEN 0 ELSE 1 END) AS invalid, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM v GROUP BY run_id
