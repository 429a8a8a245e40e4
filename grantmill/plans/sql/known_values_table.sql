-- The columns whose nulls have a known meaning, filled.
-- uses: invoice_line_table, merged_line_table, corrected_line_table, derived_line_table
SELECT agency, n_proj, n_linha,
       coalesce(COLUMNS('^(doc_valor|desp_valor|desp_inv|desp_eleg|quit_eleg|pg_valor)$'), 0) AS '\1',
       coalesce(c.pg_valor_doc, 0) AS pg_valor_doc,
       coalesce(COLUMNS('^(apresenta_socios|vendas_merc_ext_sup_0_pre_proj|consultora_em_quantos_projs)$'), 0) AS '\1',
       coalesce(COLUMNS('^(cert_sn|classe|dimensao_emp|loc_investimento|loc_sede|tipo_cae)$')::TEXT, 'nulo') AS '\1'
FROM invoice_line_table
JOIN merged_line_table USING (agency, n_proj, n_linha)
JOIN corrected_line_table c USING (agency, n_proj, n_linha)
JOIN derived_line_table USING (agency, n_proj, n_linha)
