-- What overlaps each gene and what lies next to it, by comparing all genes of a chromosome.
WITH g AS (SELECT ensembl_id, dataset, chromosome, least(start, "end") AS lo, greatest(start, "end") AS hi FROM gene_catalog),
p AS (
    SELECT a.ensembl_id, a.lo, a.hi, b.ensembl_id AS other, b.lo AS blo, b.hi AS bhi
    FROM g a LEFT JOIN g b ON a.dataset = b.dataset AND a.chromosome = b.chromosome AND a.ensembl_id <> b.ensembl_id
)
SELECT ensembl_id, coalesce(list(other ORDER BY other) FILTER (blo <= hi AND bhi >= lo), []) AS overlapping,
       arg_min(other, (-bhi, other)) FILTER (bhi < lo) AS previous_id, min(lo - bhi - 1) FILTER (bhi < lo) AS previous_gap,
       arg_min(other, (blo, other)) FILTER (blo > hi) AS next_id, min(blo - hi - 1) FILTER (blo > hi) AS next_gap
FROM p GROUP BY ensembl_id
