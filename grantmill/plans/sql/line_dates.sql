-- The three dates of each kept line after patches, typo replacements and fills.
-- uses: kept_lines, entries_in_force, date_readings, payment_request_table
WITH patches AS (
    SELECT agency, n_proj, n_doc, n_linha, codigo AS column_name, texto, true AS is_patched
    FROM lookup_lists
    WHERE lista = 'patch' AND codigo IN ('doc_data', 'pg_data')
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY agency, n_proj, n_doc, n_linha, codigo)
), cells AS (
    SELECT agency, n_proj, n_doc, n_linha, ppi,
           unnest(['doc_data', 'poc_data', 'quit_data', 'pg_data']) AS column_name,
           unnest([doc_data, poc_data, quit_data, pg_data]) AS typed
    FROM kept_lines
), corrected AS (
    SELECT cells.*, CASE WHEN is_patched THEN patches.texto
                         WHEN agency = 'a' AND column_name IN ('poc_data', 'quit_data') AND typo.codigo IS NOT NULL
                             THEN typo.texto
                         ELSE typed END AS raw
    FROM cells
    LEFT JOIN patches USING (agency, n_proj, n_doc, n_linha, column_name)
    LEFT JOIN entries_in_force typo ON typo.lista = 'typo' AND typo.codigo = typed
), moments AS (
    SELECT agency, n_proj, n_linha, ppi, map(list(column_name), list(moment)) AS m
    FROM corrected LEFT JOIN date_readings USING (raw)
    GROUP BY ALL
)
SELECT agency, n_proj, n_linha,
       coalesce(m['doc_data'], m['poc_data'], m['pg_data']) AS data_fatura,
       coalesce(m['pg_data'], m['quit_data'], m['poc_data'], m['doc_data']) AS data_pagamento,
       coalesce(r.data_ppi, data_fatura) AS data_ppi
FROM moments LEFT JOIN payment_request_table r USING (agency, n_proj, ppi)
