-- Each project's current document with the totals of its kept lines.
-- uses: current_invoice_lines, kept_lines
SELECT agency, n_proj, familia, n_doc, count(n_linha) AS n_lines, count(*) FILTER (is_sampled) AS n_sampled,
       count(*) FILTER (is_ineligible) AS n_ineligible, coalesce(sum(claimed), 0)::DOUBLE AS total_desp_eleg
FROM (SELECT DISTINCT agency, n_proj, familia, n_doc FROM current_invoice_lines)
LEFT JOIN kept_lines USING (agency, n_proj, familia, n_doc)
GROUP BY ALL
