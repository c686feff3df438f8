-- Groups of a run's genes connected by interactions: everything reachable, by recursion.
WITH RECURSIVE genes AS (
    SELECT DISTINCT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS id
    FROM gene_requests
    WHERE regexp_full_match(upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')), 'ENS[A-Z]*G[0-9]{11}')
),
links AS (
    SELECT DISTINCT a.run_id, a.id AS x, b.id AS y
    FROM (SELECT gene_a AS p, gene_b AS q FROM interactions UNION SELECT gene_b, gene_a FROM interactions) i
    JOIN genes a ON a.id = i.p JOIN genes b ON b.id = i.q AND b.run_id = a.run_id
    WHERE i.p <> i.q
),
reach AS (
    SELECT run_id, id, id AS other FROM genes
    UNION
    SELECT r.run_id, r.id, l.y FROM reach r JOIN links l ON l.run_id = r.run_id AND l.x = r.other
)
SELECT r.run_id, r.id AS ensembl_id, min(r.other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.run_id = r.run_id AND l.x = r.id) AS partners
FROM reach r GROUP BY r.run_id, r.id
