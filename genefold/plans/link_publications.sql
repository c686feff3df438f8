-- First twenty distinct papers per Entrez id by (rank, pubmed_id), with paper details.
WITH l AS (
    SELECT entrez_id, pubmed_id, min(rank) AS rank FROM paper_links GROUP BY entrez_id, pubmed_id
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY entrez_id ORDER BY rank, pubmed_id) AS rn FROM l
)
SELECT k.entrez_id, k.pubmed_id, k.rank, p.doi, p.publication_date, coalesce(p.author_list, []::VARCHAR[]) AS author_list
FROM k LEFT JOIN papers p ON p.pubmed_id = k.pubmed_id
WHERE k.rn <= 20
