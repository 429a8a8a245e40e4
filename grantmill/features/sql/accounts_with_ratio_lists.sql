-- The accounts with their ratios in one list.
-- uses: clean_company_accounts
SELECT agency, nif, ano, cae, list_value(*COLUMNS(* EXCLUDE (agency, nif, ano, cae))) AS ratios
FROM clean_company_accounts
