-- Each project of the annulment file, role and lag with the accounts of exactly that year, if there are any.
-- uses: supplied_rows, sole_applications, accounts_with_ratio_lists
WITH roles AS (
    SELECT agency, n_proj, ano_cand, unnest(['prom', 'consul']) AS role_name, unnest([applicant, consultant]) AS nif
    FROM supplied_rows LEFT JOIN sole_applications USING (agency, n_proj)
    WHERE origem = 'annulments'
)
SELECT r.*, a.ano, a.cae, coalesce(a.ratios, list_resize([]::DOUBLE[], 24)) AS ratios
FROM (SELECT *, unnest([1, 2]) AS lag FROM roles) r
LEFT JOIN accounts_with_ratio_lists a ON a.agency = r.agency AND a.nif = r.nif AND a.ano = r.ano_cand - r.lag
