-- Versions of each gene's attributes: a version starts where any attribute differs from the row before.
WITH rows AS (
    SELECT gene_key, fetched_at, payload_id,
           from_json(body, '{"display_name":"VARCHAR","species":"VARCHAR","description":"VARCHAR","biotype":"VARCHAR","seq_region_name":"VARCHAR","strand":"VARCHAR","start":"VARCHAR","end":"VARCHAR"}') AS g
    FROM raw_payloads
    WHERE source = 'ensembl' AND json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error')
),
typed AS (
    SELECT gene_key, fetched_at, payload_id, g.display_name AS gene_symbol, g.species AS organism, g.description AS description,
           g.biotype AS gene_type, g.seq_region_name AS chromosome, try_cast(g.strand AS INTEGER) AS strand,
           try_cast(g.start AS BIGINT) AS start, try_cast(g."end" AS BIGINT) AS "end"
    FROM rows
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
        OR gene_symbol IS DISTINCT FROM lag(gene_symbol) OVER w OR organism IS DISTINCT FROM lag(organism) OVER w
        OR description IS DISTINCT FROM lag(description) OVER w OR gene_type IS DISTINCT FROM lag(gene_type) OVER w
        OR chromosome IS DISTINCT FROM lag(chromosome) OVER w OR strand IS DISTINCT FROM lag(strand) OVER w
        OR start IS DISTINCT FROM lag(start) OVER w OR "end" IS DISTINCT FROM lag("end") OVER w THEN 1 ELSE 0 END AS fresh
    FROM typed WINDOW w AS (PARTITION BY gene_key ORDER BY fetched_at, payload_id)
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY gene_key ORDER BY fetched_at, payload_id) AS version FROM marked),
spans AS (
    SELECT gene_key, version, min(fetched_at) AS valid_from, count(*) AS payloads, gene_symbol, organism, description, gene_type,
           chromosome, strand, start, "end"
    FROM numbered GROUP BY ALL
)
SELECT gene_key, version, valid_from, lead(valid_from) OVER (PARTITION BY gene_key ORDER BY version) AS valid_to, payloads,
       gene_symbol, organism, description, gene_type, chromosome, strand, start, "end"
FROM spans
