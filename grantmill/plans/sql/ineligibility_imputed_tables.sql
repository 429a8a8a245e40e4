-- The accounts columns of each line after each fill.
-- uses: line_accounts_cells
WITH cells AS (
    SELECT *, unnest(['mean', 'zero']) AS fill_kind, unnest([after_mean, after_zero]) AS filled FROM line_accounts_cells
)
SELECT agency, n_proj, n_linha, fill_kind,
       p[1]::INT AS prom_ano_t1, p[2]::INT AS prom_cae_t1, p[3:26] AS prom_ratios_t1,
       p[27]::INT AS prom_ano_t2, p[28]::INT AS prom_cae_t2, p[29:52] AS prom_ratios_t2,
       c[1]::INT AS consul_ano_t1, c[2]::INT AS consul_cae_t1, c[3:26] AS consul_ratios_t1,
       c[27]::INT AS consul_ano_t2, c[28]::INT AS consul_cae_t2, c[29:52] AS consul_ratios_t2,
       f[1]::INT AS fornec_ano_t1, f[2]::INT AS fornec_cae_t1, f[3:26] AS fornec_ratios_t1,
       f[27]::INT AS fornec_ano_t2, f[28]::INT AS fornec_cae_t2, f[29:52] AS fornec_ratios_t2
FROM (
    SELECT agency, n_proj, n_linha, fill_kind,
           list(filled ORDER BY lag, place) FILTER (role_name = 'prom') AS p,
           list(filled ORDER BY lag, place) FILTER (role_name = 'consul') AS c,
           list(filled ORDER BY lag, place) FILTER (role_name = 'fornec') AS f
    FROM cells
    GROUP BY ALL
)
