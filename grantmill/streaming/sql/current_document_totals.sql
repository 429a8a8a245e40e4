-- Each project's current document with the number of its rows and the amount claimed in them.
-- uses: current_invoice_lines
SELECT agency, n_proj, familia, n_doc, count(*) AS n_rows,
       coalesce(sum(desp_eleg::DECIMAL(18, 2)), 0)::DOUBLE AS total_desp_eleg
FROM current_invoice_lines
GROUP BY ALL
