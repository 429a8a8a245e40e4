-- Among each project's main activity groups, the one with the longest name.
-- uses: main_activity_rows
SELECT agency, n_proj, grupo AS grupo_cae_proj, texto AS nome_grupo_cae_proj,
       if(grupo >= 37, 'servicos', 'industria') AS tipo_cae
FROM main_activity_rows
JOIN (
    SELECT grupo, texto FROM lookup_lists WHERE lista = 'cae' QUALIFY entry_no = max(entry_no) OVER (PARTITION BY grupo)
) USING (grupo)
QUALIFY row_number() OVER (PARTITION BY agency, n_proj ORDER BY length(texto) DESC NULLS LAST, grupo) = 1
