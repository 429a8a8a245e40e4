-- The eligible investment in each project's current header, unless its rows clash.
WITH headers AS (
    SELECT *, split_part(n_doc, '_', 1) AS x, coalesce(nullif(split_part(n_doc, '_', 2), ''), '0') AS y
    FROM expense_reviews
    WHERE regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?') AND (familia = 'appi' OR (agency = 'a' AND familia = 'facie'))
    QUALIFY if(agency = 'a',
               rank() OVER (PARTITION BY agency, n_proj ORDER BY familia = 'facie' DESC, x::BIGINT DESC),
               rank() OVER (PARTITION BY agency, n_proj ORDER BY x DESC, y DESC)) = 1
)
SELECT *
FROM (
    SELECT DISTINCT agency, n_proj, x::BIGINT AS n_doc,
           if(isfinite(elegivel), elegivel, NULL) AS investimento_elegivel_aprovado
    FROM headers
)
QUALIFY count(*) OVER (PARTITION BY agency, n_proj) = 1
