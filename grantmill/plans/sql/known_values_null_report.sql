-- The nulls of each line column before and after the known values are filled.
-- uses: line_feature_cells, invoice_line_table, merged_line_table, corrected_line_table, derived_line_table
WITH unfilled AS (
    SELECT agency, c.pg_valor_doc,
           COLUMNS('^(doc_valor|desp_valor|desp_inv|desp_eleg|quit_eleg|pg_valor)$'),
           COLUMNS('^(apresenta_socios|vendas_merc_ext_sup_0_pre_proj|consultora_em_quantos_projs)$'),
           COLUMNS('^(cert_sn|classe|dimensao_emp|loc_investimento|loc_sede|tipo_cae)$')
    FROM invoice_line_table
    JOIN merged_line_table USING (agency, n_proj, n_linha)
    JOIN corrected_line_table c USING (agency, n_proj, n_linha)
    JOIN derived_line_table USING (agency, n_proj, n_linha)
), gaps AS (
    SELECT *
    FROM (SELECT agency, count(*) - count(COLUMNS(* EXCLUDE agency)) FROM unfilled GROUP BY agency)
    UNPIVOT (n_gaps FOR column_name IN (COLUMNS(* EXCLUDE agency)))
)
SELECT agency, column_name, n_rows, coalesce(n_gaps, nulls_after) AS nulls_before, nulls_after
FROM (
    SELECT agency, column_name, count(*) AS n_rows, count(*) - count(value_text) AS nulls_after
    FROM line_feature_cells
    WHERE NOT regexp_matches(column_name, '^tm_|_falta_ies_')
    GROUP BY ALL
)
LEFT JOIN gaps USING (agency, column_name)
