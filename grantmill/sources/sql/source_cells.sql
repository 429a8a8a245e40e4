-- One row per cell of the agencies' extracts: its column's type and its value as text.
WITH records AS (
    SELECT 'applications' AS table_name, agency, c AS column_name, cell
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM applications)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'funding_lines', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM funding_lines)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'application_details', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM application_details)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'application_reviews', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM application_reviews)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'request_events', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM request_events)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'expense_reviews', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM expense_reviews)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'investment_lines', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM investment_lines)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'invoice_lines', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM invoice_lines)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'company_accounts', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM company_accounts)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
    UNION ALL SELECT 'project_features', *
    FROM (SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT] FROM project_features)
    UNPIVOT (cell FOR c IN (COLUMNS(* EXCLUDE agency)))
)
SELECT agency, table_name, column_name, cell[1] AS sql_type,
       if(sql_type = 'DOUBLE' AND NOT isfinite(try_cast(cell[2] AS DOUBLE)), NULL, cell[2]) AS value_text
FROM records
