-- Rows, keys, repeats and clashes of every extract.
-- uses: finite_invoice_lines, finite_project_features, finite_application_reviews
WITH records AS (
    SELECT agency, 'applications' AS table_name, [n_proj::TEXT] AS row_key, to_json(t)::TEXT AS content
    FROM applications t
    UNION ALL SELECT agency, 'application_reviews', [n_proj::TEXT, n_doc::TEXT], to_json(t)
    FROM finite_application_reviews t
    UNION ALL SELECT agency, 'request_events', [n_proj::TEXT, n_doc::TEXT, n_linha::TEXT], to_json([evt_data])
    FROM request_events
    UNION ALL SELECT agency, 'expense_reviews', [n_proj::TEXT, familia, n_doc],
                     to_json([if(isfinite(elegivel), elegivel, NULL)])
    FROM expense_reviews
    UNION ALL SELECT agency, 'investment_lines', [n_proj::TEXT, familia, n_doc, n_ordem::TEXT], to_json(t)
    FROM investment_lines t
    UNION ALL SELECT agency, 'invoice_lines', [n_proj::TEXT, familia, n_doc, n_linha::TEXT], to_json(t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM finite_invoice_lines) t
    UNION ALL SELECT agency, 'company_accounts', [nif, ano::TEXT], to_json(t) FROM company_accounts t
    UNION ALL SELECT agency, 'project_features', [n_proj::TEXT, origem], to_json(t) FROM finite_project_features t
)
SELECT agency, table_name, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
       count(*) FILTER (n > 1 AND n_different = 1) AS n_repeated_keys,
       count(*) FILTER (n_different > 1) AS n_clashing_keys,
       sum(if(list_count(row_key) < len(row_key), n, 0))::BIGINT AS n_null_key_rows,
       n_clashing_keys = 0 AS passed
FROM (SELECT agency, table_name, row_key, count(*) AS n, count(DISTINCT content) AS n_different
      FROM records GROUP BY ALL)
GROUP BY agency, table_name
