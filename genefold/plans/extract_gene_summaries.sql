-- Gene-summary rows from the latest JSON-object, error-free payload per (gene, Entrez id).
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
