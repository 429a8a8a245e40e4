-- The profile of every column of both feature tables.
-- uses: line_feature_cells, line_accounts_cells, project_feature_cells, project_accounts_cells, field_documentation
WITH cells AS (
    SELECT *, if(sql_type IN ('INTEGER', 'BIGINT', 'DOUBLE'), try_cast(value_text AS DOUBLE), NULL) AS number,
           if(sql_type = 'DOUBLE' AND number = 0, '0', value_text) AS entry
    FROM (
        SELECT 'lines' AS table_name, agency, column_name, sql_type, value_text FROM line_feature_cells
        UNION ALL
        SELECT 'lines', agency, column_name, if(place > 0, 'DOUBLE', 'INTEGER'), found::TEXT FROM line_accounts_cells
        UNION ALL
        SELECT 'projects', agency, column_name, sql_type, value_text FROM project_feature_cells
        UNION ALL
        SELECT 'projects', agency, column_name, if(place > 0, 'DOUBLE', 'INTEGER'), found::TEXT
        FROM project_accounts_cells
        WHERE fill_kind = 'zero'
    )
), frequencies AS (
    SELECT table_name, agency, column_name, count(*) AS n_distinct, max(n) AS top_count, min(n) AS bottom_count
    FROM (SELECT table_name, agency, column_name, entry, count(*) AS n FROM cells WHERE entry IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), measures AS (
    SELECT table_name, agency, column_name, sql_type, count(*) AS n_rows, count(entry) AS n_filled,
           avg(number) AS mean_value, stddev_samp(number) AS std_value,
           min(number) AS min_value, max(number) AS max_value,
           quantile_cont(number, [0.02, 0.05, 0.25, 0.5, 0.75, 0.95, 0.98]) AS p
    FROM cells
    GROUP BY ALL
)
SELECT table_name, agency, column_name,
       CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                     ELSE lower(sql_type) END AS data_type,
       n_filled, n_rows - n_filled AS n_null, coalesce(f.n_distinct, 0) AS n_distinct,
       round_even(n_filled * 10000 / n_rows, 0) / 100 AS pct_filled,
       round_even(n_null * 10000 / n_rows, 0) / 100 AS pct_null,
       mean_value, std_value, min_value, max_value,
       p[1] AS p02, p[2] AS p05, p[3] AS p25, p[4] AS p50, p[5] AS p75, p[6] AS p95, p[7] AS p98,
       top_count, bottom_count,
       coalesce(round_even(top_count * 10000 / n_rows, 0) / 100, 100) AS pct_top,
       coalesce(round_even(bottom_count * 10000 / n_rows, 0) / 100, 100) AS pct_bottom,
       descricao
FROM measures
LEFT JOIN frequencies f USING (table_name, agency, column_name)
LEFT JOIN field_documentation ON campo = column_name
