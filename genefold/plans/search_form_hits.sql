-- Hits of the three search forms, by comparing the words of every record with those of every search.
WITH genes AS (
    SELECT DISTINCT gene_symbol, organism, lower(gene_symbol) AS s, lower(replace(organism, '_', ' ')) AS o
    FROM gene_catalog WHERE gene_symbol IS NOT NULL AND organism IS NOT NULL
),
recs AS (
    SELECT entrez_id, rank, lower(gene_symbol) AS s, lower(organism) AS o,
           regexp_extract_all(lower(concat_ws(' ', entrez_id, gene_symbol, organism, summary)), '[\p{L}\p{N}]+') AS words
    FROM summary_catalog
),
asked AS (
    SELECT gene_symbol, organism, 'free' AS form, regexp_extract_all(s, '[\p{L}\p{N}]+') AS sw,
           regexp_extract_all(s || ' ' || o, '[\p{L}\p{N}]+') AS words FROM genes
    UNION ALL
    SELECT gene_symbol, organism, 'symbol', regexp_extract_all(s, '[\p{L}\p{N}]+'), regexp_extract_all(s, '[\p{L}\p{N}]+') FROM genes
),
hits AS (
    SELECT a.gene_symbol, a.organism, a.form, r.entrez_id, r.rank
    FROM asked a LEFT JOIN recs r ON len(a.sw) > 0 AND list_has_all(r.words, a.words)
    UNION ALL
    SELECT g.gene_symbol, g.organism, 'fields', r.entrez_id, r.rank FROM genes g LEFT JOIN recs r ON r.s = g.s AND r.o = g.o
)
SELECT gene_symbol, organism, form, count(entrez_id) AS total, arg_min(entrez_id, (rank, entrez_id)) AS first_id
FROM hits GROUP BY ALL
