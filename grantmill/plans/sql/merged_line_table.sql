-- Each line with its request's date text, its review and its application.
-- uses: kept_lines, payment_request_table, application_review_table, application_table
SELECT * EXCLUDE (data_ppi, indicators)
FROM (SELECT agency, n_proj, n_linha, n_doc, ppi FROM kept_lines)
LEFT JOIN payment_request_table USING (agency, n_proj, ppi)
LEFT JOIN application_review_table USING (agency, n_proj)
LEFT JOIN application_table USING (agency, n_proj)
