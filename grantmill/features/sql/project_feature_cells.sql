-- One row per cell of the annulment feature table outside its accounts: its column's type and its value as text.
-- uses: annulment_feature_table
SELECT agency, column_name, cell[1] AS sql_type, cell[2] AS value_text
FROM (
    SELECT agency, [typeof(COLUMNS(* EXCLUDE agency)), COLUMNS(* EXCLUDE agency)::TEXT]
    FROM (SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(ano|cae|ratios)_t')) FROM annulment_feature_table)
)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE agency)))
