-- The regions of each sole application's two municipalities.
-- uses: sole_applications, entries_in_force
SELECT agency, n_proj, i.texto AS regiao_investimento, s.texto AS regiao_sede
FROM sole_applications
LEFT JOIN entries_in_force i ON i.lista = 'nuts' AND i.codigo = concelho_promotor
LEFT JOIN entries_in_force s ON s.lista = 'nuts' AND s.codigo = concelho_resumo
