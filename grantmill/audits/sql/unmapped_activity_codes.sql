-- The main activity codes without a group.
-- uses: main_activity_rows
SELECT agency, cae, count(DISTINCT n_proj) AS n_projects, min(n_proj) AS first_proj
FROM main_activity_rows
WHERE grupo IS NULL
GROUP BY ALL
