-- Preferred accession per gene: first canonical hit, else last Swiss-Prot hit, else first hit.
WITH h AS (
    SELECT g.ensembl_id, p.uniprot_id, p.rank,
           CASE WHEN coalesce(p.is_canonical, false) THEN 0
                WHEN coalesce(contains(p.entry_type, 'Swiss-Prot'), false) THEN 1 ELSE 2 END AS tier
    FROM gene_catalog g JOIN protein_catalog p ON p.transcript_id = g.canonical_transcript
),
best AS (
    SELECT ensembl_id, min(tier) AS tier FROM h GROUP BY ensembl_id
),
pick AS (
    SELECT h.ensembl_id, h.uniprot_id,
           row_number() OVER (PARTITION BY h.ensembl_id
                              ORDER BY CASE WHEN h.tier = 1 THEN -h.rank ELSE h.rank END, h.uniprot_id) AS rn
    FROM h JOIN best b ON b.ensembl_id = h.ensembl_id AND b.tier = h.tier
)
SELECT g.ensembl_id, g.canonical_transcript, p.uniprot_id
FROM gene_catalog g LEFT JOIN pick p ON p.ensembl_id = g.ensembl_id AND p.rn = 1
