-- The supplier's latest accounts that are at least one, and two, years older than each line's request.
-- uses: kept_lines, line_dates, clean_company_accounts
WITH dated AS (
    SELECT agency, n_proj, n_linha, nif_fornecedor AS nif, year(data_ppi)::INT AS ref_ano
    FROM kept_lines JOIN line_dates USING (agency, n_proj, n_linha)
), y AS (
    SELECT agency, n_proj, n_linha, nif, ref_ano,
           max(ano) FILTER (ano <= ref_ano - 1) AS year_1, max(ano) FILTER (ano <= ref_ano - 2) AS year_2
    FROM dated LEFT JOIN clean_company_accounts USING (agency, nif)
    GROUP BY ALL
)
SELECT y.agency, n_proj, n_linha, ref_ano,
       COLUMNS(t1.* EXCLUDE (agency, nif)) AS 'fornec_\0_t1',
       COLUMNS(t2.* EXCLUDE (agency, nif)) AS 'fornec_\0_t2'
FROM y
LEFT JOIN clean_company_accounts t1 ON t1.agency = y.agency AND t1.nif = y.nif AND t1.ano = year_1
LEFT JOIN clean_company_accounts t2 ON t2.agency = y.agency AND t2.nif = y.nif AND t2.ano = year_2
