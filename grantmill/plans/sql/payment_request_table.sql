-- The date of each request's last step, unless that step's rows clash.
-- uses: date_readings
SELECT agency, n_proj, ppi, evt_data, moment AS data_ppi
FROM (
    SELECT DISTINCT agency, n_proj, n_doc AS ppi, evt_data FROM request_events
    WHERE n_doc IS NOT NULL
    QUALIFY n_linha = max(n_linha) OVER (PARTITION BY agency, n_proj, n_doc)
)
LEFT JOIN date_readings ON raw = evt_data
QUALIFY count(*) OVER (PARTITION BY agency, n_proj, ppi) = 1
