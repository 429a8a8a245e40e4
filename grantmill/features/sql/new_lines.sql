-- The claims of submitted requests that no review document lists.
-- uses: tax_numbers
WITH submitted AS (
    SELECT DISTINCT * EXCLUDE (loaded_at, doc_valor, desp_valor, desp_inv, desp_eleg, quit_eleg, pg_valor),
           if(isfinite(COLUMNS('_valor$|_eleg$|_inv$')), COLUMNS('_valor$|_eleg$|_inv$'), NULL)
    FROM request_lines
)
SELECT l.*, coalesce(t.nif, '0') AS nif_fornecedor, t.kind AS supplier_kind, desp_eleg::DECIMAL(18, 2) AS claimed
FROM submitted l
LEFT JOIN tax_numbers t ON t.raw = l.doc_nif
WHERE tipo IN ('FT', 'VE', 'CL') AND c_an IS DISTINCT FROM 'X' AND n_linha IS NOT NULL AND ppi IS NOT NULL
  AND NOT EXISTS (FROM invoice_lines d WHERE d.agency = l.agency AND d.n_proj = l.n_proj AND d.ppi = l.ppi)
QUALIFY count(*) OVER (PARTITION BY agency, n_proj, n_linha) = 1
