-- Years in which a supplier's net invoices exceed its turnover.
-- uses: kept_lines, line_dates, clean_company_accounts
SELECT l.agency, nif_fornecedor, ano, count(DISTINCT n_proj) AS n_projects, count(*) AS n_lines,
       coalesce(sum(desp_valor::DECIMAL(18, 2)), 0)::DOUBLE AS total_desp_valor, volume_negocios
FROM kept_lines l
JOIN line_dates USING (agency, n_proj, n_linha)
JOIN clean_company_accounts a ON a.agency = l.agency AND a.nif = nif_fornecedor AND ano = year(data_fatura)
GROUP BY ALL
HAVING total_desp_valor > volume_negocios
