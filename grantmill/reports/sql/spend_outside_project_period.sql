-- Projects with invoices dated before their start or after their end.
-- uses: kept_lines, line_dates, sole_applications, date_readings
WITH dated AS (
    SELECT agency, n_proj, started.moment::DATE AS dt_inicio, ended.moment::DATE AS dt_fim,
           data_fatura::DATE AS invoiced, coalesce(claimed, 0) AS amount
    FROM kept_lines
    JOIN line_dates USING (agency, n_proj, n_linha)
    JOIN sole_applications a USING (agency, n_proj)
    LEFT JOIN date_readings started ON started.raw = a.dt_inicio
    LEFT JOIN date_readings ended ON ended.raw = a.dt_fim
)
SELECT agency, n_proj, dt_inicio, dt_fim,
       count(*) FILTER (invoiced < dt_inicio) AS n_early,
       sum(if(invoiced < dt_inicio, amount, 0))::DOUBLE AS early_amount,
       count(*) FILTER (invoiced > dt_fim) AS n_late, sum(if(invoiced > dt_fim, amount, 0))::DOUBLE AS late_amount,
       sum(amount)::DOUBLE AS total_desp_eleg
FROM dated
GROUP BY ALL
HAVING n_early + n_late > 0
