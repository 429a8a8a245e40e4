-- The feature table, with its ratios and its other numbers in lists.
-- uses: line_features, line_feature_cells, line_accounts_table
SELECT agency, n_proj, n_linha, n_doc, ppi, n_ordem, poc_conta, cert_sn, an_eleg_e, nif_fornecedor, classe,
       classe_grupo, projs_aprov_prom, nif_promotor, nif_consultora, dimensao_emp, loc_investimento, loc_sede,
       nome_grupo_cae_proj, tipo_cae, data_fatura, data_pagamento, data_ppi, inelegivel,
       a.* EXCLUDE (agency, n_proj, n_linha),
       tm_palavras, tm_semelhanca, tm_clareza, tm_novidade, int_values, bigint_values, double_values
FROM line_features
JOIN line_accounts_table a USING (agency, n_proj, n_linha)
JOIN (
    SELECT agency, n_proj, n_linha,
           (list(value_text ORDER BY column_name) FILTER (sql_type = 'INTEGER'))::INT[] AS int_values,
           (list(value_text ORDER BY column_name) FILTER (sql_type = 'BIGINT'))::BIGINT[] AS bigint_values,
           (list(value_text ORDER BY column_name) FILTER (sql_type = 'DOUBLE'))::DOUBLE[] AS double_values
    FROM line_feature_cells
    WHERE NOT regexp_full_match(column_name, 'n_proj|n_linha|n_doc|ppi|n_ordem|inelegivel|tm_.*|.*_falta_ies_t.')
    GROUP BY ALL
) USING (agency, n_proj, n_linha)
