-- Exact statistics of each ratio per year.
-- uses: accounts_with_ratio_lists, ratio_names
SELECT * EXCLUDE (p), p[1] AS p02, p[2] AS p05, p[3] AS p25, p[4] AS p50, p[5] AS p75, p[6] AS p95, p[7] AS p98
FROM (
    SELECT agency, ano, ratio AS ratio_name, count(number) AS n_filled, count(*) - count(number) AS n_null,
           avg(number) AS mean_value, stddev_samp(number) AS std_value,
           min(number) AS min_value, max(number) AS max_value,
           quantile_cont(number, [0.02, 0.05, 0.25, 0.5, 0.75, 0.95, 0.98]) AS p
    FROM (SELECT agency, ano, ratio, ratios[place] AS number FROM accounts_with_ratio_lists, ratio_names)
    GROUP BY ALL
)
