-- Genes outside a run that interact with its genes: each tail summed from log-gamma terms, then Benjamini-Hochberg.
WITH genes AS (
    SELECT DISTINCT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS id
    FROM gene_requests
    WHERE regexp_full_match(upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')), 'ENS[A-Z]*G[0-9]{11}')
),
links AS (
    SELECT gene_a AS x, gene_b AS y FROM interactions WHERE gene_a <> gene_b
    UNION SELECT gene_b, gene_a FROM interactions WHERE gene_a <> gene_b
),
degree AS (SELECT x, count(*) AS partners FROM links GROUP BY x),
sizes AS (SELECT run_id, count(*) AS run_genes FROM genes JOIN degree ON x = id GROUP BY run_id),
tests AS (
    SELECT g.run_id, l.y AS ensembl_id, count(*) AS run_partners, any_value(run_genes) AS run_genes,
           any_value(partners) AS partners, (SELECT count(*) FROM degree) AS network_genes
    FROM genes g JOIN links l ON l.x = g.id JOIN sizes s ON s.run_id = g.run_id JOIN degree d ON d.x = l.y
    WHERE NOT EXISTS (SELECT 1 FROM genes o WHERE o.run_id = g.run_id AND o.id = l.y)
    GROUP BY g.run_id, l.y
),
combos AS (SELECT DISTINCT network_genes - 1 AS tot, run_genes AS n, partners AS K, run_partners AS hits FROM tests),
probs AS (
    SELECT tot, n, K, hits, least(1.0, sum(exp(
        lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1)
        + lgamma(tot - n + 1) - lgamma(K - i + 1) - lgamma(tot - n - K + i + 1)
        - lgamma(tot + 1) + lgamma(K + 1) + lgamma(tot - K + 1)))) AS p
    FROM (SELECT *, unnest(range(greatest(hits, n + K - tot), least(n, K) + 1)) AS i FROM combos) GROUP BY ALL
),
ranked AS (
    SELECT t.*, p, row_number() OVER (PARTITION BY run_id ORDER BY p) AS place, count(*) OVER (PARTITION BY run_id) AS m
    FROM tests t JOIN probs ON tot = network_genes - 1 AND n = run_genes AND K = partners AND hits = run_partners
)
SELECT run_id, ensembl_id, run_partners, run_genes, partners, network_genes, p AS p_value,
       min(m * p / place) OVER (PARTITION BY run_id ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p_adjusted
FROM ranked
