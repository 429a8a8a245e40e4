-- One row per cell of line_features, the key included: its column's type and its value as text.
-- uses: line_features
SELECT agency, line[1] AS n_proj, line[2] AS n_linha, column_name, cell[1] AS sql_type, cell[2] AS value_text
FROM (
    SELECT agency, [n_proj, n_linha] AS line, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT]
    FROM line_features
)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (agency, line))))
