-- Invoices that occur in several projects.
-- uses: kept_lines, date_readings
SELECT agency, nif_fornecedor, moment::DATE AS invoice_day, doc_valor, count(DISTINCT n_proj) AS n_projects,
       min(n_proj) AS first_proj, max(n_proj) AS last_proj, count(*) AS n_lines,
       coalesce(sum(claimed), 0)::DOUBLE AS total_desp_eleg, total_desp_eleg > doc_valor AS over_claimed
FROM kept_lines JOIN date_readings ON raw = doc_data
WHERE nif_fornecedor <> '0' AND doc_valor > 0
GROUP BY agency, nif_fornecedor, invoice_day, doc_valor
HAVING n_projects > 1
