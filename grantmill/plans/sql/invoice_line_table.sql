-- Each kept line with its flags, supplier features, approved investment and class.
-- uses: kept_lines, line_flags, line_supplier_counts, line_spend_shares, supplier_pair_flags
-- uses: approved_investment, investment_class_groups
SELECT l.agency, l.n_proj, l.n_linha, l.n_doc, ppi, l.n_ordem, doc_data, poc_data, quit_data, pg_data,
       doc_valor, desp_valor, desp_inv, desp_eleg, quit_eleg, pg_valor, pg_valor_doc, poc_conta, cert_sn,
       an_eleg_e, an_eleg_v,
       f.* EXCLUDE (agency, n_proj, n_linha),
       c.* EXCLUDE (agency, n_proj, n_linha, nif_fornecedor),
       s.* EXCLUDE (agency, n_proj, n_linha),
       pares_fornc_dif_projs, investimento_elegivel_aprovado, classe, classe_grupo
FROM kept_lines l
JOIN line_flags f USING (agency, n_proj, n_linha)
JOIN line_supplier_counts c USING (agency, n_proj, n_linha)
JOIN line_spend_shares s USING (agency, n_proj, n_linha)
JOIN supplier_pair_flags p ON p.agency = l.agency AND p.nif_fornecedor = l.nif_fornecedor
LEFT JOIN approved_investment a ON a.agency = l.agency AND a.n_proj = l.n_proj AND a.n_doc = l.n_doc
LEFT JOIN investment_class_groups i
    ON i.agency = l.agency AND i.n_proj = l.n_proj AND i.n_doc = l.n_doc AND i.n_ordem IS NOT DISTINCT FROM l.n_ordem
