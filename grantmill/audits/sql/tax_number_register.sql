-- Every tax number with the projects in which it plays each role.
-- uses: tax_numbers
WITH mentions AS (
    SELECT agency, n_proj, 'applicant' AS role_name, nif_promotor AS raw FROM applications
    UNION SELECT agency, n_proj, 'consultant', nif_consultora FROM applications
    UNION SELECT agency, n_proj, 'partner', nif FROM application_details WHERE topico = 'socio'
    UNION SELECT agency, n_proj, 'supplier', doc_nif FROM invoice_lines
)
SELECT agency, nif, is_valid, kind AS nif_kind,
       count(DISTINCT n_proj) FILTER (role_name = 'applicant') AS as_applicant,
       count(DISTINCT n_proj) FILTER (role_name = 'consultant') AS as_consultant,
       count(DISTINCT n_proj) FILTER (role_name = 'partner') AS as_partner,
       count(DISTINCT n_proj) FILTER (role_name = 'supplier') AS as_supplier
FROM mentions JOIN tax_numbers USING (raw)
GROUP BY ALL
