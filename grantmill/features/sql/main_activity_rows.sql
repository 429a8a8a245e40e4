-- Each project's activity rows with the greatest share, and their groups.
-- uses: entries_in_force
SELECT d.agency, d.n_proj, d.cae, e.grupo
FROM application_details d
LEFT JOIN entries_in_force e ON e.lista = 'cae' AND e.codigo = d.cae
WHERE topico = 'cae' AND isfinite(perc)
QUALIFY perc = max(perc) OVER (PARTITION BY d.agency, d.n_proj)
