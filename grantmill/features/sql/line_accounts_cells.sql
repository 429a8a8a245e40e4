-- One row per accounts cell of each line: as found, and after each of the two fills.
-- uses: line_role_years, line_features, ratio_names
WITH fields AS (
    SELECT ratio AS field, place, is_history FROM ratio_names
    UNION ALL VALUES ('ano', -1, false), ('cae', 0, false)
), cells AS (
    SELECT agency, n_proj, n_linha, role_name, lag, place,
           role_name || '_' || field || '_t' || lag AS column_name,
           CASE field WHEN 'ano' THEN ano WHEN 'cae' THEN cae ELSE ratios[place] END AS found,
           CASE role_name
               WHEN 'prom' THEN emp_recente = 1 OR nif_prom_valido = 0 OR prom_falta_ies_t1 + prom_falta_ies_t2 > 0
                                OR (is_history AND emp_menos_4_anos_cand = 1)
               WHEN 'consul' THEN nif_consul_valido = 0 OR consul_falta_ies_t1 + consul_falta_ies_t2 > 0
               ELSE nif_fornec_valido = 0 OR tipo_fornec_estrangeiro = 1
                    OR fornec_falta_ies_t1 + fornec_falta_ies_t2 > 0
           END AS is_explained
    FROM line_role_years JOIN line_features USING (agency, n_proj, n_linha), fields
), markers AS (
    SELECT agency, column_name, min(found) - avg(found) AS marker FROM cells GROUP BY ALL
)
SELECT cells.*,
       coalesce(found, CASE WHEN is_explained THEN if(place > 0, marker, 0) END) AS after_mean,
       coalesce(found, CASE WHEN is_explained THEN 0 END) AS after_zero
FROM cells JOIN markers USING (agency, column_name)
