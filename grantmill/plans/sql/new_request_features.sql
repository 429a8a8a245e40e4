-- The invoice line table of the new lines, counted together with the kept ones, and the date of each request.
-- uses: new_lines, kept_lines, approved_investment, investment_class_groups, payment_request_table
WITH lines AS (
    SELECT *, coalesce(claimed, 0) AS amount
    FROM (SELECT *, true AS is_new FROM new_lines UNION ALL BY NAME SELECT *, false AS is_new FROM kept_lines)
), present AS (
    SELECT DISTINCT agency, n_proj, nif_fornecedor FROM lines
), first_companions AS (
    SELECT agency, nif_fornecedor, (arg_min(n_projects, other) > 1)::INT AS is_repeated
    FROM (SELECT agency, x.nif_fornecedor, y.nif_fornecedor AS other, count(*) AS n_projects
          FROM present x JOIN present y USING (agency, n_proj)
          WHERE x.nif_fornecedor <> y.nif_fornecedor
          GROUP BY ALL)
    GROUP BY ALL
), features AS (
    SELECT agency, n_proj, n_linha, ppi, n_ordem, doc_data, poc_data, quit_data, pg_data, doc_valor, desp_valor,
           desp_inv, desp_eleg, quit_eleg, pg_valor, pg_valor_doc, poc_conta, cert_sn, nif_fornecedor,
           CASE WHEN doc_pais NOT IN ('', 'nan', '<NA>') THEN (doc_pais = 'PT')::INT END AS fornec_pt,
           (supplier_kind IS NOT NULL OR fornec_pt IS NOT DISTINCT FROM 0)::INT AS nif_fornec_valido,
           (supplier_kind IS NOT DISTINCT FROM 'singular')::INT AS tipo_fornec_singular,
           1 - fornec_pt AS tipo_fornec_estrangeiro,
           (supplier_kind IS NOT DISTINCT FROM 'coletivo')::INT AS tipo_fornec_coletivo,
           (supplier_kind IS NOT DISTINCT FROM 'outro')::INT AS tipo_fornec_outro,
           ((agency, n_proj) IN (SELECT (agency, n_proj) FROM expense_reviews WHERE familia = 'facie'))::INT AS em_encerramento,
           count(*) OVER supplier AS num_rubricas_fornec,
           count(*) OVER supply AS num_rubricas_fornec_proj,
           count(*) OVER billing AS num_rubricas_fornec_ppi,
           count(DISTINCT n_proj) OVER supplier AS projs_fornc_fornece,
           (projs_fornc_fornece = 1)::INT AS fornc_so_fornece_este_proj,
           (sum(amount) OVER (PARTITION BY agency, n_proj))::DOUBLE AS total_desp_eleg_proj,
           (sum(amount) OVER (PARTITION BY agency, n_proj, ppi))::DOUBLE AS total_desp_eleg_ppi,
           (sum(amount) OVER supply)::DOUBLE AS total_desp_eleg_fornc_proj,
           (sum(amount) OVER billing)::DOUBLE AS total_desp_eleg_fornc_ppi,
           (sum(amount) OVER supplier)::DOUBLE AS total_desp_eleg_fornc,
           total_desp_eleg_fornc_proj / nullif(total_desp_eleg_proj, 0) AS contrib_fornc_desp_proj,
           total_desp_eleg_fornc_ppi / nullif(total_desp_eleg_ppi, 0) AS contrib_fornc_desp_ppi,
           desp_eleg / nullif(total_desp_eleg_ppi, 0) AS contrib_rubrica_ppi
    FROM lines
    WINDOW supplier AS (PARTITION BY agency, nif_fornecedor),
           supply AS (PARTITION BY agency, nif_fornecedor, n_proj),
           billing AS (PARTITION BY agency, nif_fornecedor, n_proj, ppi)
    QUALIFY is_new
)
SELECT l.*, coalesce(is_repeated, 0) AS pares_fornc_dif_projs, investimento_elegivel_aprovado, classe, classe_grupo, data_ppi
FROM features l
LEFT JOIN first_companions USING (agency, nif_fornecedor)
LEFT JOIN approved_investment USING (agency, n_proj)
LEFT JOIN payment_request_table USING (agency, n_proj, ppi)
LEFT JOIN investment_class_groups i ON i.agency = l.agency AND i.n_proj = l.n_proj AND i.n_ordem IS NOT DISTINCT FROM l.n_ordem
