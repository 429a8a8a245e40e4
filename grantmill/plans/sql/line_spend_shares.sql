-- The spend of each kept line's project, request and supplier, and the shares between them.
-- uses: kept_lines
SELECT agency, n_proj, n_linha,
       (sum(amount) OVER (PARTITION BY agency, n_proj))::DOUBLE AS total_desp_eleg_proj,
       (sum(in_request) OVER (PARTITION BY agency, n_proj, ppi))::DOUBLE AS total_desp_eleg_ppi,
       (sum(amount) OVER (PARTITION BY agency, n_proj, nif_fornecedor))::DOUBLE AS total_desp_eleg_fornc_proj,
       (sum(in_request) OVER (PARTITION BY agency, n_proj, ppi, nif_fornecedor))::DOUBLE AS total_desp_eleg_fornc_ppi,
       (sum(amount) OVER (PARTITION BY agency, nif_fornecedor))::DOUBLE AS total_desp_eleg_fornc,
       total_desp_eleg_fornc_proj / nullif(total_desp_eleg_proj, 0) AS contrib_fornc_desp_proj,
       total_desp_eleg_fornc_ppi / nullif(total_desp_eleg_ppi, 0) AS contrib_fornc_desp_ppi,
       desp_eleg / nullif(total_desp_eleg_ppi, 0) AS contrib_rubrica_ppi
FROM (SELECT *, coalesce(claimed, 0) AS amount, if(ppi IS NULL, NULL, amount) AS in_request FROM kept_lines)
