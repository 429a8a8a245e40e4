-- Each kept line's consultant, named or taken from a consultancy invoice.
-- uses: kept_lines, sole_applications, investment_class_groups, clean_company_accounts
SELECT l.agency, l.n_proj, n_linha,
       coalesce(
           a.consultant IS NULL AND nif_fornecedor <> '0' AND c.nif IS NOT NULL
           AND if(l.agency = 'a', classe IN (220, 331, 332, 334, 999), classe IN (312, 352))
           AND regexp_full_match(poc_conta, '(442|622|626|661)(\.0)?'),
           false)::INT AS consultor_imputado,
       CASE WHEN consultor_imputado = 1 THEN nif_fornecedor
            WHEN a.n_proj IS NOT NULL THEN coalesce(a.consultant, '0') END AS nif_consultora
FROM kept_lines l
LEFT JOIN sole_applications a ON a.agency = l.agency AND a.n_proj = l.n_proj
LEFT JOIN investment_class_groups i
    ON i.agency = l.agency AND i.n_proj = l.n_proj AND i.n_doc = l.n_doc AND i.n_ordem IS NOT DISTINCT FROM l.n_ordem
LEFT JOIN (
    SELECT DISTINCT agency, nif FROM clean_company_accounts
    WHERE cae IN (69200, 70100, 70210, 70220, 73200, 74900, 82110, 82190, 82990)
) c ON c.agency = l.agency AND c.nif = nif_fornecedor
