-- The accounts of each line's three roles for the two preceding years, and flags for missing ones.
-- uses: line_role_years
SELECT agency, n_proj, n_linha,
       y[5].ano AS prom_ano_t1, y[5].cae AS prom_cae_t1, y[5].ratios AS prom_ratios_t1,
       y[6].ano AS prom_ano_t2, y[6].cae AS prom_cae_t2, y[6].ratios AS prom_ratios_t2,
       y[1].ano AS consul_ano_t1, y[1].cae AS consul_cae_t1, y[1].ratios AS consul_ratios_t1,
       y[2].ano AS consul_ano_t2, y[2].cae AS consul_cae_t2, y[2].ratios AS consul_ratios_t2,
       y[3].ano AS fornec_ano_t1, y[3].cae AS fornec_cae_t1, y[3].ratios AS fornec_ratios_t1,
       y[4].ano AS fornec_ano_t2, y[4].cae AS fornec_cae_t2, y[4].ratios AS fornec_ratios_t2,
       (prom_ano_t1 IS NULL)::INT AS prom_falta_ies_t1, (prom_ano_t2 IS NULL)::INT AS prom_falta_ies_t2,
       (consul_ano_t1 IS NULL)::INT AS consul_falta_ies_t1, (consul_ano_t2 IS NULL)::INT AS consul_falta_ies_t2,
       (fornec_ano_t1 IS NULL)::INT AS fornec_falta_ies_t1, (fornec_ano_t2 IS NULL)::INT AS fornec_falta_ies_t2
FROM (
    SELECT agency, n_proj, n_linha, list(struct_pack(ano, cae, ratios) ORDER BY role_name, lag) AS y
    FROM line_role_years
    GROUP BY ALL
)
