-- Over-represented GO terms per run: each tail summed from log-gamma terms, then Benjamini-Hochberg.
WITH keys AS (
    SELECT DISTINCT run_id, upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS ensembl_id
    FROM gene_requests WHERE requested_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT l.dataset, l.ensembl_id, l.go_id
    FROM term_links l JOIN gene_catalog g ON g.ensembl_id = l.ensembl_id AND g.dataset = l.dataset
    JOIN term_catalog c ON c.go_id = l.go_id
    WHERE g.organism IS NOT NULL AND l.go_id <> ''
),
bg AS (SELECT dataset, count(DISTINCT ensembl_id) AS N FROM pairs GROUP BY ALL),
ts AS (SELECT dataset, go_id, count(*) AS K FROM pairs GROUP BY ALL),
s AS (SELECT run_id, dataset, count(DISTINCT ensembl_id) AS n FROM keys JOIN pairs USING (ensembl_id) GROUP BY ALL),
h AS (SELECT run_id, dataset, go_id, count(*) AS k FROM keys JOIN pairs USING (ensembl_id) GROUP BY ALL),
tests AS (
    SELECT h.run_id, h.dataset, h.go_id, h.k AS kk, s.n AS nn, ts.K AS mk, bg.N AS tot
    FROM h JOIN s USING (run_id, dataset) JOIN ts USING (dataset, go_id) JOIN bg USING (dataset)
),
combos AS (SELECT DISTINCT kk, nn, mk, tot FROM tests),
probs AS (
    SELECT kk, nn, mk, tot, least(1.0, sum(exp(
        lgamma(mk + 1) - lgamma(i + 1) - lgamma(mk - i + 1)
        + lgamma(tot - mk + 1) - lgamma(nn - i + 1) - lgamma(tot - mk - nn + i + 1)
        - lgamma(tot + 1) + lgamma(nn + 1) + lgamma(tot - nn + 1)))) AS p
    FROM (SELECT *, unnest(range(greatest(kk, nn + mk - tot), least(mk, nn) + 1)) AS i FROM combos) GROUP BY ALL
),
ranked AS (
    SELECT t.*, p, row_number() OVER (PARTITION BY run_id, dataset ORDER BY p) AS place,
           count(*) OVER (PARTITION BY run_id, dataset) AS m
    FROM tests t JOIN probs USING (kk, nn, mk, tot)
)
SELECT run_id, dataset, go_id, go_name, go_aspect, kk AS sample_hits, nn AS sample_genes, mk AS background_hits,
       tot AS background_genes, p AS p_value,
       min(m * p / place) OVER (PARTITION BY run_id, dataset ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p_adjusted
FROM ranked JOIN term_catalog USING (go_id)
