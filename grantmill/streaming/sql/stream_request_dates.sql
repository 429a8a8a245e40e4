-- Each request's steps and the date of the last.
-- uses: date_readings
WITH steps AS (
    SELECT agency, n_proj, n_doc AS ppi, n_linha, count(DISTINCT [evt_data]) > 1 AS is_clash, max(moment) AS moment
    FROM request_events LEFT JOIN date_readings ON raw = evt_data
    WHERE n_doc IS NOT NULL AND n_linha IS NOT NULL
    GROUP BY ALL
)
SELECT agency, n_proj, ppi, count(*) OVER request AS n_steps, n_linha AS last_step, is_clash,
       if(is_clash, NULL, moment) AS data_ppi
FROM steps
WINDOW request AS (PARTITION BY agency, n_proj, ppi)
QUALIFY n_linha = max(n_linha) OVER request
