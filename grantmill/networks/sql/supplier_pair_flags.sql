-- Each supplier's companions, read off all pairs.
-- uses: kept_lines, supplier_pairs
SELECT agency, nif_x AS nif_fornecedor, min(nif_y) AS first_companion, count(nif_y) AS n_companions,
       coalesce(arg_min(is_repeated, nif_y), 0) AS pares_fornc_dif_projs, coalesce(max(is_repeated), 0) AS any_repeated
FROM (SELECT DISTINCT agency, nif_fornecedor AS nif_x FROM kept_lines)
LEFT JOIN supplier_pairs USING (agency, nif_x)
GROUP BY ALL
