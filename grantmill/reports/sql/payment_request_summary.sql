-- Each project's requests in order, with running totals and the days between them.
-- uses: kept_lines, approved_investment, payment_request_table
SELECT agency, n_proj, ppi, n_lines, n_suppliers, amount::DOUBLE AS total_desp_eleg,
       (sum(amount) OVER in_order)::DOUBLE AS running_desp_eleg,
       running_desp_eleg / nullif(investimento_elegivel_aprovado, 0) AS budget_share,
       data_ppi, (data_ppi::DATE - lag(data_ppi::DATE) OVER in_order)::INT AS days_since_previous
FROM (
    SELECT agency, n_proj, ppi, count(*) AS n_lines, count(DISTINCT nullif(nif_fornecedor, '0')) AS n_suppliers,
           coalesce(sum(claimed), 0) AS amount
    FROM kept_lines
    WHERE ppi IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN approved_investment USING (agency, n_proj)
LEFT JOIN payment_request_table USING (agency, n_proj, ppi)
WINDOW in_order AS (PARTITION BY agency, n_proj ORDER BY ppi)
