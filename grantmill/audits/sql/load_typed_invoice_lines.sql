-- Every invoice row with its texts read, and the names of those that could not be.
-- uses: date_readings, amount_readings, tax_numbers
SELECT agency, n_proj, familia, n_doc, n_linha, t.nif AS doc_nif,
       doc.moment AS doc_data, poc.moment AS poc_data, quit.moment AS quit_data, pg.moment AS pg_data,
       a.amount AS pg_valor_doc,
       [name FOR name IN [
           if(l.doc_data IS NOT NULL AND doc.moment IS NULL, 'doc_data', NULL),
           if(regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?'), NULL, 'n_doc'),
           if(l.pg_data IS NOT NULL AND pg.moment IS NULL, 'pg_data', NULL),
           if(l.pg_valor_doc IS NOT NULL AND a.amount IS NULL, 'pg_valor_doc', NULL),
           if(l.poc_data IS NOT NULL AND poc.moment IS NULL, 'poc_data', NULL),
           if(l.quit_data IS NOT NULL AND quit.moment IS NULL, 'quit_data', NULL)
       ] IF name IS NOT NULL] AS bad_columns
FROM invoice_lines l
LEFT JOIN tax_numbers t ON t.raw = l.doc_nif
LEFT JOIN date_readings doc ON doc.raw = l.doc_data
LEFT JOIN date_readings poc ON poc.raw = l.poc_data
LEFT JOIN date_readings quit ON quit.raw = l.quit_data
LEFT JOIN date_readings pg ON pg.raw = l.pg_data
LEFT JOIN amount_readings a ON a.raw = l.pg_valor_doc
