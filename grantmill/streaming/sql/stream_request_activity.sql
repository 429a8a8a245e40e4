-- Distinct events per week, and those first delivered more than 14 days late.
-- uses: date_readings
SELECT agency, date_trunc('week', moment)::DATE AS week_start, count(*) AS n_events,
       count(*) FILTER (first_delivery > moment + INTERVAL 14 DAYS) AS n_late
FROM (
    SELECT agency, n_proj, n_doc, n_linha, moment, min(loaded_at) AS first_delivery
    FROM request_events JOIN date_readings ON raw = evt_data
    WHERE n_doc IS NOT NULL AND n_linha IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
