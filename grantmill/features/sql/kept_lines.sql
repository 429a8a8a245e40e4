-- The current claims whose line number is their own, with supplier, sampling and label.
-- uses: current_invoice_lines, tax_numbers
SELECT l.*,
       coalesce(t.nif, '0') AS nif_fornecedor,
       t.kind AS supplier_kind,
       desp_eleg::DECIMAL(18, 2) AS claimed,
       amostra IS NOT NULL OR an_vd_v IS NOT NULL AS is_sampled,
       coalesce(desp_eleg > an_eleg_v
                OR (an_eleg_v IS NULL AND desp_eleg IS NOT NULL AND an_eleg_e IN ('N', '?')), false)
           AS is_ineligible,
       if(is_ineligible, (desp_eleg - coalesce(an_eleg_v, 0))::DECIMAL(18, 2), 0) AS refused
FROM current_invoice_lines l
LEFT JOIN tax_numbers t ON t.raw = l.doc_nif
WHERE tipo IN ('FT', 'VE', 'CL') AND c_an IS DISTINCT FROM 'X' AND n_linha IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY agency, n_proj, n_linha) = 1
