-- Typed papers; a missing author list is an empty list.
SELECT pubmed_id, doi, publication_date, coalesce(author_list, []::VARCHAR[]) AS author_list,
       len(coalesce(author_list, []::VARCHAR[])) AS n_authors
FROM papers
