-- The days from invoice to payment per invoice year.
-- uses: line_dates, payment_date_repair
SELECT agency, year(data_fatura)::INT AS ano_fatura, count(*) AS n_lines, count(rule_no) AS n_repaired,
       count(*) FILTER (delay < 0) AS n_negative, avg(delay) AS mean_days,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.95) AS p95_days
FROM (
    SELECT agency, data_fatura, rule_no,
           floor((epoch(if(rule_no IS NULL, d.data_pagamento, r.data_pagamento)) - epoch(data_fatura)) / 86400) AS delay
    FROM line_dates d LEFT JOIN payment_date_repair r USING (agency, n_proj, n_linha)
)
WHERE delay IS NOT NULL
GROUP BY ALL
