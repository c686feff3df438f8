-- Interaction rows with at least one end among the requested ids.
WITH r AS (
    SELECT DISTINCT upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS id FROM gene_requests
)
SELECT interaction_id, gene_a, gene_b, experimental_system,
       gene_a IN (SELECT id FROM r) AND gene_b IN (SELECT id FROM r) AS both_requested
FROM interactions
WHERE gene_a IN (SELECT id FROM r) OR gene_b IN (SELECT id FROM r)
