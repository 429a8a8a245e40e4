-- Each kept line's three roles, with the company and the year to look back from.
-- uses: kept_lines, sole_applications, consultant_imputation, line_dates
SELECT agency, n_proj, n_linha,
       unnest(['prom', 'consul', 'fornec']) AS role_name,
       unnest([a.applicant, c.nif_consultora, l.nif_fornecedor]) AS nif,
       unnest([a.ano_cand, year(d.data_ppi)::INT, year(d.data_ppi)::INT]) AS ref_ano
FROM kept_lines l
JOIN consultant_imputation c USING (agency, n_proj, n_linha)
JOIN line_dates d USING (agency, n_proj, n_linha)
LEFT JOIN sole_applications a USING (agency, n_proj)
