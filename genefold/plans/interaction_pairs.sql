-- Unordered interaction pairs with record counts and sorted distinct systems.
SELECT least(gene_a, gene_b) AS gene_low, greatest(gene_a, gene_b) AS gene_high, count(*) AS records,
       coalesce(list_sort(list(DISTINCT experimental_system) FILTER (WHERE experimental_system IS NOT NULL)), []::VARCHAR[]) AS systems
FROM interactions WHERE gene_a IS NOT NULL AND gene_b IS NOT NULL
GROUP BY 1, 2
