-- One row per feature cell of each line that a model may learn from, per fill kind, with its column's sparseness.
-- uses: line_features, line_feature_cells, line_accounts_cells
WITH cells AS (
    SELECT agency, n_proj, n_linha, unnest(['mean', 'zero']) AS fill_kind, column_name, value_text
    FROM line_feature_cells
    WHERE column_name NOT IN ('poc_conta', 'em_amostra', 'projs_aprov_prom',
                              'data_fatura', 'data_pagamento', 'data_ppi',
                              'nif_fornecedor', 'nif_consultora', 'nif_promotor', 'an_eleg_e', 'an_eleg_v',
                              'classe_grupo', 'ano_cand', 'ano_abertura', 'nome_grupo_cae_proj')
    UNION ALL
    SELECT agency, n_proj, n_linha, unnest(['mean', 'zero']), column_name, unnest([after_mean, after_zero])::TEXT
    FROM line_accounts_cells
    WHERE place > 0
), chosen AS (
    SELECT cells.*, inelegivel
    FROM cells JOIN line_features USING (agency, n_proj, n_linha)
    WHERE projs_aprov_prom = 'E' AND em_amostra = 1 AND classe <> '999'
)
SELECT *
FROM chosen
JOIN (
    SELECT agency, fill_kind, column_name, count(value_text) * 100 < count(*) * 95 AS is_sparse FROM chosen GROUP BY ALL
) USING (agency, fill_kind, column_name)
