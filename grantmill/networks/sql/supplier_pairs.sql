-- Every ordered pair of suppliers with the projects that they share.
-- uses: kept_lines
WITH present AS (SELECT DISTINCT agency, n_proj, nif_fornecedor AS nif FROM kept_lines)
SELECT agency, x.nif AS nif_x, y.nif AS nif_y, count(*) AS n_projects, (count(*) > 1)::INT AS is_repeated
FROM present x JOIN present y USING (agency, n_proj)
WHERE x.nif <> y.nif
GROUP BY ALL
