-- Detail rows from payloads: genes and summary records, domains and terms, matched by full outer joins.
WITH g AS (
    WITH ranked AS (
        SELECT gene_key, body,
               row_number() OVER (PARTITION BY gene_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM raw_payloads
        WHERE source = 'ensembl' AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
          AND NOT try(list_contains(json_keys(body), 'error'))
    ),
    g AS (
        SELECT gene_key, from_json(body, '{"id":"VARCHAR","display_name":"VARCHAR","species":"VARCHAR","description":"VARCHAR","biotype":"VARCHAR","seq_region_name":"VARCHAR","strand":"VARCHAR","start":"VARCHAR","end":"VARCHAR"}') AS j
        FROM ranked WHERE rn = 1
    )
    SELECT gene_key, coalesce(j.id, gene_key) AS ensembl_id, j.display_name AS gene_symbol, j.species AS organism,
           j.description AS description, j.biotype AS gene_type, j.seq_region_name AS chromosome,
           TRY_CAST(j.strand AS INTEGER) AS strand, TRY_CAST(j.start AS BIGINT) AS start, TRY_CAST(j."end" AS BIGINT) AS "end"
    FROM g
),
n AS (
    WITH ranked AS (
        SELECT gene_key, record_key, body,
               row_number() OVER (PARTITION BY gene_key, record_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM raw_payloads
        WHERE source = 'ncbi_gene' AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
          AND NOT try(list_contains(json_keys(body), 'error'))
    ),
    s AS (
        SELECT gene_key, record_key, from_json(body, '{"NomenclatureSymbol":"VARCHAR","Organism":{"ScientificName":"VARCHAR","TaxID":"VARCHAR"},"GenomicInfo":[{"ChrLoc":"VARCHAR","ChrStart":"VARCHAR","ChrStop":"VARCHAR"}],"GeneWeight":"VARCHAR","Summary":"VARCHAR"}') AS j
        FROM ranked WHERE rn = 1
    )
    SELECT gene_key AS ensembl_id, record_key AS entrez_id, j.NomenclatureSymbol AS gene_symbol,
           j.Organism.ScientificName AS organism, j.Organism.TaxID AS taxon_id,
           j.GenomicInfo[1].ChrLoc AS chromosome, TRY_CAST(j.GenomicInfo[1].ChrStart AS BIGINT) AS start,
           TRY_CAST(j.GenomicInfo[1].ChrStop AS BIGINT) AS "end", TRY_CAST(j.GeneWeight AS BIGINT) AS weight,
           j.Summary AS summary
    FROM s
),
d AS (
    WITH ranked AS (
        SELECT gene_key, record_key, body,
               row_number() OVER (PARTITION BY gene_key, record_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM raw_payloads
        WHERE source = 'interpro'
          AND (body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
               OR (json_valid(body) AND try(json_type(body)) = 'OBJECT' AND NOT try(list_contains(json_keys(body), 'error'))))
    ),
    cur AS (SELECT gene_key, record_key, body FROM ranked WHERE rn = 1),
    parsed AS (
        SELECT gene_key, record_key,
               unnest(from_json(body, '{"results":[{"metadata":{"accession":"VARCHAR","name":"VARCHAR","type":"VARCHAR","go_terms":[{"identifier":"VARCHAR"}]}}]}').results) AS r
        FROM cur WHERE NOT (body IS NULL OR regexp_replace(body, '\s', '', 'g') = '')
    ),
    entries AS (
        SELECT gene_key, record_key, r.metadata.accession AS acc, r.metadata.name AS nm, r.metadata.type AS tp,
               CASE WHEN len(r.metadata.go_terms) > 0 THEN list_transform(r.metadata.go_terms, lambda x: x.identifier)
                    ELSE [NULL::VARCHAR] END AS gos
        FROM parsed
    )
    SELECT DISTINCT gene_key AS ensembl_id, record_key AS uniprot_id, acc AS interpro_id, nm AS interpro_name,
           tp AS interpro_type, unnest(gos) AS go_id
    FROM entries
    UNION
    SELECT gene_key, record_key, NULL, NULL, NULL, NULL FROM cur WHERE body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
),
t AS (
    WITH ranked AS (
        SELECT gene_key, record_key, body,
               row_number() OVER (PARTITION BY gene_key, record_key ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM raw_payloads
        WHERE source = 'go' AND (body IS NULL OR regexp_replace(body, '\s', '', 'g') = ''
              OR (json_valid(body) AND try(json_type(body)) = 'OBJECT' AND NOT try(list_contains(json_keys(body), 'error'))))
    ),
    hits AS (
        SELECT gene_key, regexp_replace(record_key, '^([^_]*)_', '\1:') AS searched,
               unnest((from_json(body, '{"results":[{"id":"VARCHAR","name":"VARCHAR","aspect":"VARCHAR","definition":{"text":"VARCHAR"}}]}').results)[1:25]) AS h
        FROM ranked WHERE rn = 1 AND body IS NOT NULL AND regexp_replace(body, '\s', '', 'g') <> ''
    )
    SELECT DISTINCT gene_key AS ensembl_id, searched AS go_id, h.name AS go_name, h.aspect AS go_aspect,
           h.definition.text AS go_definition
    FROM hits WHERE h.id = searched
),
td AS (
    SELECT coalesce(t.ensembl_id, d.ensembl_id) AS gene, d.uniprot_id, d.interpro_id, d.interpro_name, d.interpro_type,
           t.go_id, t.go_name, t.go_aspect, t.go_definition
    FROM t FULL JOIN d ON t.ensembl_id = d.ensembl_id AND t.go_id = d.go_id
),
ng AS (
    SELECT coalesce(n.ensembl_id, g.ensembl_id) AS gene, n.gene_symbol, n.organism, n.taxon_id, g.description, n.chromosome,
           g.strand, n.start, n."end", n.entrez_id, n.weight, n.summary
    FROM n FULL JOIN g ON n.ensembl_id = g.ensembl_id
)
SELECT DISTINCT coalesce(ng.gene, td.gene) AS ensembl_id, gene_symbol, organism, taxon_id, description, chromosome, strand, start, "end",
       entrez_id, weight, summary, uniprot_id, interpro_id, interpro_name, interpro_type, go_id, go_name, go_aspect, go_definition
FROM ng FULL JOIN td ON ng.gene = td.gene
