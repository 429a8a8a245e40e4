-- The twenty most and least frequent values of each text and bigint column of the invoice lines.
-- uses: source_cells
SELECT agency, column_name, list_name,
       row_number() OVER (
           PARTITION BY agency, column_name, list_name ORDER BY if(list_name = 'most', -n_rows, n_rows), value_text
       )::INT AS place,
       value_text, n_rows
FROM (
    SELECT agency, column_name, value_text, count(*) AS n_rows
    FROM source_cells
    WHERE table_name = 'invoice_lines' AND sql_type IN ('VARCHAR', 'BIGINT') AND value_text IS NOT NULL
    GROUP BY ALL
), (VALUES ('most'), ('least')) AS lists(list_name)
QUALIFY place <= 20
