-- The outcome of each cell patch.
-- uses: kept_lines
SELECT entry_no,
       CASE WHEN agency IS NULL OR n_proj IS NULL OR n_doc IS NULL OR n_linha IS NULL OR codigo IS NULL
                 OR codigo NOT IN ('doc_data', 'pg_data') THEN 'invalid'
            WHEN entry_no < max(entry_no) OVER (PARTITION BY agency, n_proj, n_doc, n_linha, codigo) THEN 'overridden'
            WHEN nif_fornecedor IS NULL THEN 'no_line'
            WHEN if(codigo = 'doc_data', doc_data, pg_data) IS NOT DISTINCT FROM texto THEN 'unchanged'
            ELSE 'applied' END AS outcome,
       CASE WHEN outcome IN ('unchanged', 'applied') THEN if(codigo = 'doc_data', doc_data, pg_data) END AS old_text,
       texto AS new_text
FROM lookup_lists LEFT JOIN kept_lines USING (agency, n_proj, n_doc, n_linha)
WHERE lista = 'patch'
