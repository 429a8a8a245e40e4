-- The row of each project in each supplied file, unless its rows clash.
-- uses: finite_project_features
SELECT * FROM (SELECT DISTINCT * FROM finite_project_features)
QUALIFY count(*) OVER (PARTITION BY agency, n_proj, origem) = 1
