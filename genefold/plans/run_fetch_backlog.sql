-- Needed lookups of all requested valid genes that no usable payload answers.
WITH ids AS (
    SELECT DISTINCT upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')) AS id
    FROM gene_requests
    WHERE regexp_full_match(upper(regexp_replace(requested_id, '^\s+|\s+$', '', 'g')), 'ENS[A-Z]*G[0-9]{11}')
),
known AS (
    SELECT ensembl_id, gene_symbol, dataset,
           upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species
    FROM gene_catalog JOIN ids ON id = ensembl_id
),
prot AS (
    SELECT k.ensembl_id, p.uniprot_id, row_number() OVER (PARTITION BY k.ensembl_id ORDER BY p.rank DESC, p.uniprot_id DESC) AS rn
    FROM known k JOIN protein_catalog p ON p.gene_symbol = k.gene_symbol AND p.organism = k.species
),
summ AS (
    SELECT k.ensembl_id, s.entrez_id, row_number() OVER (PARTITION BY k.ensembl_id ORDER BY s.rank, s.entrez_id) AS rn
    FROM known k JOIN summary_catalog s ON s.gene_symbol = k.gene_symbol AND s.organism = k.species
),
needed AS (
    SELECT 'ensembl' AS source, id AS gene_key, id AS record_key FROM ids
    UNION SELECT 'interpro', ensembl_id, uniprot_id FROM prot WHERE rn = 1
    UNION SELECT 'ncbi_gene', ensembl_id, entrez_id FROM summ WHERE rn <= 20
    UNION SELECT 'go', k.ensembl_id, replace(l.go_id, ':', '_')
          FROM known k JOIN term_links l ON l.ensembl_id = k.ensembl_id AND l.dataset = k.dataset WHERE l.go_id <> ''
),
landed AS (
    SELECT source, gene_key, record_key, count(*) AS n, max(fetched_at) AS latest,
           bool_or(body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
                   OR (json_valid(body) AND coalesce(try(json_type(body)) = 'OBJECT', false)
                       AND NOT coalesce(try(list_contains(json_keys(body), 'error')), false))) AS ok
    FROM raw_payloads GROUP BY ALL
)
SELECT source, gene_key, record_key, coalesce(n, 0) AS failed, latest AS last_failed_at
FROM needed LEFT JOIN landed USING (source, gene_key, record_key) WHERE NOT coalesce(ok, false)
