-- The lines and projects of each kept line's supplier.
-- uses: kept_lines
SELECT agency, n_proj, n_linha, nif_fornecedor,
       count(*) OVER (PARTITION BY agency, nif_fornecedor) AS num_rubricas_fornec,
       count(*) OVER (PARTITION BY agency, nif_fornecedor, n_proj) AS num_rubricas_fornec_proj,
       nullif(count(ppi) OVER (PARTITION BY agency, nif_fornecedor, n_proj, ppi), 0) AS num_rubricas_fornec_ppi,
       count(DISTINCT n_proj) OVER (PARTITION BY agency, nif_fornecedor) AS projs_fornc_fornece,
       (projs_fornc_fornece = 1)::INT AS fornc_so_fornece_este_proj
FROM kept_lines
