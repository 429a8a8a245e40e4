-- Each distinct date or amount text that cannot be read.
-- uses: date_readings, amount_readings
WITH cells AS (
    SELECT agency, n_proj, column_name, raw_text
    FROM invoice_lines UNPIVOT (raw_text FOR column_name IN (doc_data, poc_data, quit_data, pg_data, pg_valor_doc))
    UNION ALL SELECT agency, n_proj, column_name, raw_text
    FROM applications UNPIVOT (raw_text FOR column_name IN (dt_const, dt_inicio_act, dt_inicio, dt_fim))
    UNION ALL SELECT agency, n_proj, 'evt_data', evt_data FROM request_events WHERE evt_data IS NOT NULL
)
SELECT agency, column_name, raw_text, count(*) AS n_rows, count(DISTINCT n_proj) AS n_projects,
       EXISTS (FROM lookup_lists WHERE lista = 'typo' AND codigo = raw_text) AS has_typo_entry
FROM cells
WHERE if(column_name = 'pg_valor_doc',
         raw_text NOT IN (SELECT raw FROM amount_readings),
         raw_text NOT IN (SELECT raw FROM date_readings))
GROUP BY agency, column_name, raw_text
