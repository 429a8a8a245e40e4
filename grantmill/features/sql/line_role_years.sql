-- Each line, role and lag with the accounts of exactly that year, if there are any.
-- uses: line_roles, accounts_with_ratio_lists
SELECT r.*, a.ano, a.cae, coalesce(a.ratios, list_resize([]::DOUBLE[], 24)) AS ratios
FROM (SELECT *, unnest([1, 2]) AS lag FROM line_roles) r
LEFT JOIN accounts_with_ratio_lists a ON a.agency = r.agency AND a.nif = r.nif AND a.ano = r.ref_ano - r.lag
