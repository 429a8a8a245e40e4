-- One typed row per company and year, unless its rows disagree.
-- uses: tax_numbers
WITH parsed AS (
    SELECT agency, t.nif, ano,
           try_cast(regexp_extract(cae, '^ *(\d{1,9}) *$', 1) AS INT) AS cae,
           try_cast(regexp_extract(COLUMNS(a.* EXCLUDE (nif, agency, ficheiro, ano, cae)),
                                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM company_accounts a JOIN tax_numbers t ON t.raw = a.nif
    WHERE ano IS NOT NULL
)
SELECT *
FROM (
    SELECT DISTINCT agency, nif, ano, cae,
           CASE WHEN isfinite(COLUMNS(* EXCLUDE (agency, nif, ano, cae)))
                THEN COLUMNS(* EXCLUDE (agency, nif, ano, cae)) END
    FROM parsed
)
QUALIFY count(*) OVER (PARTITION BY agency, nif, ano) = 1
