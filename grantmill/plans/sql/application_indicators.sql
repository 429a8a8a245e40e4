-- Every indicator of every topic that a project has, with its flag.
WITH listed AS (
    SELECT agency, n_proj, topico,
           topico || '_' || CASE topico WHEN 'tipologia' THEN tipologia WHEN 'dominio' THEN dominio END AS label,
           topico = 'dominio' OR selecao IS NOT NULL AS is_ticked
    FROM application_details
    WHERE label IS NOT NULL
)
SELECT agency, n_proj, column_name, max(label = column_name AND is_ticked)::INT AS flag
FROM listed JOIN (SELECT DISTINCT agency, topico, label AS column_name FROM listed) USING (agency, topico)
GROUP BY ALL
