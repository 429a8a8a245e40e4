-- What joining each raw extract would do to the kept lines.
-- uses: kept_lines, date_readings, tax_numbers
WITH counted AS (
    SELECT agency,
           (SELECT count(*) FROM applications r WHERE r.agency = l.agency AND r.n_proj = l.n_proj) AS applications,
           (SELECT count(*) FROM application_reviews r
            WHERE r.agency = l.agency AND r.n_proj = l.n_proj AND parecer = 'E')
               AS application_reviews,
           (SELECT count(*) FROM project_features r
            WHERE r.agency = l.agency AND r.n_proj = l.n_proj AND origem = 'text_lines') AS text_lines,
           (SELECT count(*) FROM company_accounts r JOIN tax_numbers t ON t.raw = r.nif
            WHERE r.agency = l.agency AND t.nif = l.nif_fornecedor AND ano = l.year_before) AS company_accounts
    FROM (SELECT *, year(moment) - 1 AS year_before FROM kept_lines LEFT JOIN date_readings ON raw = doc_data) l
)
SELECT agency, join_name, count(*) AS rows_before, sum(greatest(n, 1))::BIGINT AS rows_after,
       count(*) FILTER (n = 0) AS n_unmatched, count(*) FILTER (n > 1) AS n_multiplied,
       rows_before = rows_after AS passed
FROM counted UNPIVOT (n FOR join_name IN (applications, application_reviews, text_lines, company_accounts))
GROUP BY agency, join_name
