-- The columns of the ineligibility feature table other than the accounts and the indicators.
-- uses: invoice_line_table, merged_line_table, corrected_line_table, derived_line_table, known_values_table
-- uses: line_accounts_table, supplied_rows
SELECT k.*,
       l.* EXCLUDE (agency, n_proj, n_linha, doc_data, poc_data, quit_data, pg_data, doc_valor, desp_valor, desp_inv,
                    desp_eleg, quit_eleg, pg_valor, pg_valor_doc, cert_sn, classe),
       m.* EXCLUDE (agency, n_proj, n_linha, n_doc, ppi, evt_data, nat_jur, socios, nif_consultora, nif_consul_valido,
                    tipo_consul_singular, tipo_consul_estrangeiro, tipo_consul_coletivo, tipo_consul_outro,
                    apresenta_socios, vendas_merc_ext_sup_0_pre_proj,
                    dimensao_emp, loc_investimento, loc_sede, tipo_cae),
       c.* EXCLUDE (agency, n_proj, n_linha, pg_valor_doc),
       d.* EXCLUDE (agency, n_proj, n_linha, consultora_em_quantos_projs),
       COLUMNS('_falta_ies_t.$'),
       t.tm_palavras, t.tm_semelhanca, t.tm_clareza, t.tm_novidade
FROM known_values_table k
JOIN invoice_line_table l USING (agency, n_proj, n_linha)
JOIN merged_line_table m USING (agency, n_proj, n_linha)
JOIN corrected_line_table c USING (agency, n_proj, n_linha)
JOIN derived_line_table d USING (agency, n_proj, n_linha)
JOIN line_accounts_table a USING (agency, n_proj, n_linha)
LEFT JOIN (SELECT * FROM supplied_rows WHERE origem = 'text_lines') t USING (agency, n_proj)
