-- Every readable amount text of the invoice lines, with its value.
SELECT raw, tidy::DOUBLE AS amount
FROM (
    SELECT DISTINCT pg_valor_doc AS raw,
           regexp_replace(replace(replace(pg_valor_doc, ' ', ''), ',', '.'), '\.$', '') AS tidy
    FROM invoice_lines
)
WHERE regexp_full_match(tidy, '-?\d+(\.\d+)?')
