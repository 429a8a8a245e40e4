-- Missing accounts by role and reference year.
-- uses: line_role_years
SELECT agency, role_name, ref_ano, count(*) AS n_lines, count(DISTINCT company) AS n_companies,
       count(*) FILTER (lacks_1) AS missing_t1, count(*) FILTER (lacks_2) AS missing_t2,
       count(*) FILTER (lacks_1 AND lacks_2) AS missing_both,
       count(DISTINCT company) FILTER (lacks_1 OR lacks_2) AS companies_missing
FROM (
    SELECT agency, n_proj, n_linha, role_name, ref_ano, nullif(nif, '0') AS company,
           bool_or(lag = 1 AND ano IS NULL) AS lacks_1, bool_or(lag = 2 AND ano IS NULL) AS lacks_2
    FROM line_role_years
    GROUP BY ALL
)
GROUP BY ALL
