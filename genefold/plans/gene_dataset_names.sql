-- Species display name and derived mart dataset name per gene.
WITH t AS (
    SELECT ensembl_id, organism, dataset, string_split(organism, '_') AS tok FROM gene_catalog
),
d AS (
    SELECT ensembl_id, organism, dataset,
           upper(substr(replace(organism, '_', ' '), 1, 1)) || substr(replace(organism, '_', ' '), 2) AS species_name,
           lower(array_to_string(list_transform(tok[1:len(tok) - 1], lambda x: substr(x, 1, 1)), '') || tok[len(tok)] || '_gene_ensembl') AS derived_dataset
    FROM t
)
SELECT ensembl_id, organism, species_name, derived_dataset, derived_dataset = dataset AS matches_catalog FROM d
