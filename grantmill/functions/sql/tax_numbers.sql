-- Every text in the extracts that stands for a tax number, with the number, its validity and its kind.
WITH texts AS (
    SELECT unnest([nif_promotor, nif_consultora]) AS raw FROM applications
    UNION SELECT nif FROM application_details
    UNION SELECT doc_nif FROM invoice_lines
    UNION SELECT doc_nif FROM request_lines
    UNION SELECT nif FROM company_accounts
), numbers AS (
    SELECT raw, regexp_replace(trim(raw, ' '), '\.0$', '') AS nif FROM texts
), checked AS (
    SELECT raw, nif, list_sum([try_cast(nif[i] AS INT) * (10 - i) FOR i IN range(1, 10)]) % 11 AS remainder
    FROM numbers
    WHERE nif NOT IN ('', '0', 'nan', 'None', '<NA>')
)
SELECT raw, nif,
       regexp_full_match(nif, '\d{9}') AND (remainder = 0 OR (remainder = 1 AND nif[9] = '0')) AS is_valid,
       CASE WHEN NOT is_valid THEN NULL
            WHEN nif[1] IN ('1', '2') THEN 'singular'
            WHEN nif[1] IN ('3', '4') THEN 'estrangeiro'
            WHEN nif[1] = '5' THEN 'coletivo'
            ELSE 'outro' END AS kind
FROM checked
