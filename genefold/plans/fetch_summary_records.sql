-- Text records for the Entrez ids of the landed summary payloads.
SELECT entrez_id, coalesce(gene_symbol, '') || chr(10) || coalesce(organism, '') || chr(10) || coalesce(summary, '') AS text
FROM summary_catalog
WHERE entrez_id IN (SELECT record_key FROM raw_payloads WHERE source = 'ncbi_gene')
