-- The columns that the corrections change or add.
-- uses: merged_line_table, invoice_line_table, line_dates, payment_date_repair, consultant_imputation, amount_readings
SELECT agency, n_proj, n_linha,
       if(coalesce(m.socios, 0) = 0 AND nat_jur IN (10, 15, 55), 1, m.socios) AS socios,
       data_fatura,
       if(rule_no IS NULL, d.data_pagamento, r.data_pagamento) AS data_pagamento,
       data_ppi, consultor_imputado, c.nif_consultora,
       if(consultor_imputado = 1, nif_fornec_valido, m.nif_consul_valido) AS nif_consul_valido,
       if(consultor_imputado = 1, tipo_fornec_singular, m.tipo_consul_singular) AS tipo_consul_singular,
       if(consultor_imputado = 1, tipo_fornec_estrangeiro, m.tipo_consul_estrangeiro) AS tipo_consul_estrangeiro,
       if(consultor_imputado = 1, tipo_fornec_coletivo, m.tipo_consul_coletivo) AS tipo_consul_coletivo,
       if(consultor_imputado = 1, tipo_fornec_outro, m.tipo_consul_outro) AS tipo_consul_outro,
       amount AS pg_valor_doc
FROM merged_line_table m
JOIN invoice_line_table l USING (agency, n_proj, n_linha)
JOIN line_dates d USING (agency, n_proj, n_linha)
JOIN consultant_imputation c USING (agency, n_proj, n_linha)
LEFT JOIN payment_date_repair r USING (agency, n_proj, n_linha)
LEFT JOIN amount_readings ON raw = l.pg_valor_doc
