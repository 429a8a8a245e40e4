-- Whether a project's foreign sales add up to more than 0.
SELECT agency, n_proj,
       (sum(if(isfinite(vendas_pre), vendas_pre, 0)::DECIMAL(18, 2)) > 0)::INT AS vendas_merc_ext_sup_0_pre_proj
FROM application_details
WHERE topico = 'venda'
GROUP BY ALL
