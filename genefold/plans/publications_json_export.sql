-- Per catalog gene: its papers (twenty best summary records, twenty papers each) as JSON text.
WITH g AS (
    SELECT ensembl_id, gene_symbol, upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog WHERE gene_symbol IS NOT NULL AND organism IS NOT NULL
),
m AS (
    SELECT g.ensembl_id, s.entrez_id, row_number() OVER (PARTITION BY g.ensembl_id ORDER BY s.rank, s.entrez_id) AS rn
    FROM g JOIN summary_catalog s ON s.gene_symbol = g.gene_symbol AND s.organism = g.species
),
l AS (
    SELECT entrez_id, pubmed_id, min(rank) AS rank FROM paper_links GROUP BY entrez_id, pubmed_id
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY entrez_id ORDER BY rank, pubmed_id) AS rn FROM l
),
gp AS (
    SELECT DISTINCT m.ensembl_id, k.pubmed_id, p.doi, p.publication_date, coalesce(p.author_list, []::VARCHAR[]) AS authors
    FROM m JOIN k ON k.entrez_id = m.entrez_id AND k.rn <= 20
    LEFT JOIN papers p ON p.pubmed_id = k.pubmed_id
    WHERE m.rn <= 20
),
agg AS (
    SELECT ensembl_id,
           to_json(list(pubmed_id ORDER BY pubmed_id)) AS pubmed_id,
           '{' || string_agg(to_json(pubmed_id) || ':' || coalesce(to_json(doi), 'null'), ',' ORDER BY pubmed_id) || '}' AS doi,
           '{' || string_agg(to_json(pubmed_id) || ':' || coalesce(to_json(publication_date), 'null'), ',' ORDER BY pubmed_id) || '}' AS publication_date,
           '{' || string_agg(to_json(pubmed_id) || ':' || to_json(authors), ',' ORDER BY pubmed_id) || '}' AS author_list
    FROM gp GROUP BY ensembl_id
)
SELECT c.ensembl_id, coalesce(a.pubmed_id, '[]') AS pubmed_id, coalesce(a.doi, '{}') AS doi,
       coalesce(a.publication_date, '{}') AS publication_date, coalesce(a.author_list, '{}') AS author_list
FROM gene_catalog c LEFT JOIN agg a ON a.ensembl_id = c.ensembl_id
