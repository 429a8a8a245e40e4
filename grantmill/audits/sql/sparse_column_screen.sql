-- The nulls of each supplied column, whether it is kept, and the complete rows of its file.
-- uses: finite_project_features
WITH cells AS (
    SELECT *, count(*) OVER w AS n_rows, n_rows - count(cell) OVER w AS n_null, n_null * 20 <= n_rows AS is_kept
    FROM (
        SELECT row_number() OVER () AS row_no, agency, origem, COLUMNS(* EXCLUDE (agency, origem, n_proj))::DOUBLE
        FROM finite_project_features
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, agency, origem))))
    WHERE if(column_name LIKE 'tm%', origem IN ('text_lines', 'text_annulments'), origem = 'annulments')
    WINDOW w AS (PARTITION BY agency, origem, column_name)
)
SELECT DISTINCT agency, origem, column_name, n_rows, n_null, is_kept,
       n_rows - count(DISTINCT row_no) FILTER (is_kept AND cell IS NULL) OVER (PARTITION BY agency, origem)
           AS rows_complete
FROM cells
