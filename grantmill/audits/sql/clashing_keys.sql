-- Each key whose rows differ, with the columns in which they do.
-- uses: finite_invoice_lines, finite_project_features, finite_application_reviews
WITH records AS (
    SELECT agency, 'applications' AS table_name, [n_proj::TEXT] AS key_values, to_json(t) AS content FROM applications t
    UNION ALL SELECT agency, 'application_reviews', [n_proj::TEXT, n_doc::TEXT], to_json(t)
    FROM finite_application_reviews t
    UNION ALL SELECT agency, 'request_events', [n_proj::TEXT, n_doc::TEXT, n_linha::TEXT],
                     to_json(struct_pack(evt_data))
    FROM request_events
    UNION ALL SELECT agency, 'expense_reviews', [n_proj::TEXT, familia, n_doc],
                     to_json({elegivel: if(isfinite(elegivel), elegivel, NULL)})
    FROM expense_reviews
    UNION ALL SELECT agency, 'investment_lines', [n_proj::TEXT, familia, n_doc, n_ordem::TEXT], to_json(t)
    FROM investment_lines t
    UNION ALL SELECT agency, 'invoice_lines', [n_proj::TEXT, familia, n_doc, n_linha::TEXT], to_json(t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM finite_invoice_lines) t
    UNION ALL SELECT agency, 'company_accounts', [nif, ano::TEXT], to_json(t) FROM company_accounts t
    UNION ALL SELECT agency, 'project_features', [n_proj::TEXT, origem], to_json(t) FROM finite_project_features t
), cells AS (
    SELECT agency, table_name, key_values, unnest(map_entries(content::MAP(TEXT, TEXT))) AS cell FROM records
)
SELECT agency, table_name, key_values, n_rows, list(column_name ORDER BY column_name) AS differing_columns
FROM (
    SELECT agency, table_name, key_values, cell.key AS column_name, count(*) AS n_rows
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT [cell.value]) > 1
)
GROUP BY ALL
