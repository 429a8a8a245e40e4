-- The accounts found for the applicant and the consultant of each project in the annulment file.
-- uses: supplied_rows, sole_applications, clean_company_accounts
SELECT r.agency, n_proj, role_name, r.nif,
       COLUMNS(t1.* EXCLUDE (agency, nif)) AS '\0_t1',
       COLUMNS(t2.* EXCLUDE (agency, nif)) AS '\0_t2'
FROM (
    SELECT agency, n_proj, ano_cand,
           unnest(['prom', 'consul']) AS role_name, unnest([applicant, coalesce(consultant, '0')]) AS nif
    FROM supplied_rows JOIN sole_applications USING (agency, n_proj)
    WHERE origem = 'annulments'
) r
LEFT JOIN clean_company_accounts t1 ON t1.agency = r.agency AND t1.nif = r.nif AND t1.ano = ano_cand - 1
LEFT JOIN clean_company_accounts t2 ON t2.agency = r.agency AND t2.nif = r.nif AND t2.ano = ano_cand - 2
WHERE r.nif IS NOT NULL
