-- The distinct invoice rows of each project's current document.
-- uses: finite_invoice_lines
SELECT DISTINCT agency, n_proj, familia, x::BIGINT AS n_doc, * EXCLUDE (agency, n_proj, familia, n_doc, loaded_at, x, y)
FROM (
    SELECT *, split_part(n_doc, '_', 1) AS x, coalesce(nullif(split_part(n_doc, '_', 2), ''), '0') AS y
    FROM finite_invoice_lines
    WHERE regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?') AND (familia = 'appi' OR (agency = 'a' AND familia = 'facie'))
    QUALIFY if(agency = 'a',
               rank() OVER (PARTITION BY agency, n_proj ORDER BY familia = 'facie' DESC, x::BIGINT DESC),
               rank() OVER (PARTITION BY agency, n_proj ORDER BY x DESC, y DESC)) = 1
)
