-- One row per accounts cell of each project of the annulment file and fill kind, after that fill.
-- uses: project_role_years, application_general_features, ratio_names
WITH fields AS (
    SELECT ratio AS field, place, is_history FROM ratio_names
    UNION ALL VALUES ('ano', -1, false), ('cae', 0, false)
), years AS (
    SELECT *, count(ano) OVER (PARTITION BY agency, n_proj, role_name) < 2 AS lacks_a_year FROM project_role_years
), cells AS (
    SELECT agency, n_proj, role_name, lag, place,
           role_name || '_' || field || '_t' || lag AS column_name,
           CASE field WHEN 'ano' THEN ano WHEN 'cae' THEN cae ELSE ratios[place] END AS found,
           lacks_a_year OR if(role_name = 'prom',
                              emp_recente = 1 OR nif_prom_valido = 0 OR (is_history AND emp_menos_4_anos_cand = 1),
                              nif_consul_valido = 0) AS is_explained
    FROM years LEFT JOIN application_general_features USING (agency, n_proj), fields
), fills AS (
    SELECT agency, column_name, unnest(['mean', 'zero']) AS fill_kind, unnest([marker, 0]) AS fill
    FROM (SELECT agency, column_name, if(max(place) > 0, min(found) - avg(found), 0) AS marker FROM cells GROUP BY ALL)
)
SELECT cells.*, fill_kind, coalesce(found, CASE WHEN is_explained THEN fill END) AS filled
FROM cells JOIN fills USING (agency, column_name)
