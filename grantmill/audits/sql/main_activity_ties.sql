-- Projects by their number of equally weighted main groups.
-- uses: main_activity_rows
SELECT agency, n_groups, count(*) AS n_projects,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY agency) AS pct_projects
FROM (SELECT agency, n_proj, count(DISTINCT grupo) AS n_groups FROM main_activity_rows GROUP BY ALL)
WHERE n_groups > 0
GROUP BY agency, n_groups
