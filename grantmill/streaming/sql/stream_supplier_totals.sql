-- Each supplier's kept lines, projects and spend.
-- uses: kept_lines
SELECT agency, nif_fornecedor, count(*) AS num_rubricas_fornec, count(DISTINCT n_proj) AS projs_fornc_fornece,
       coalesce(sum(claimed), 0)::DOUBLE AS total_desp_eleg_fornc
FROM kept_lines
GROUP BY ALL
