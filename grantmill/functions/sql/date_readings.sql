-- Every readable date text in the extracts and lists, with the moment that it stands for.
WITH texts AS (
    SELECT unnest([doc_data, poc_data, quit_data, pg_data]) AS raw FROM invoice_lines
    UNION SELECT unnest([dt_const, dt_inicio_act, dt_inicio, dt_fim]) FROM applications
    UNION SELECT evt_data FROM request_events
    UNION SELECT texto FROM lookup_lists
), items AS (
    SELECT raw, trim(unnest(string_split(replace(raw, '/', '-'), 'e')), ' ') AS item FROM texts
), fields AS (
    SELECT raw,
           regexp_full_match(item, '(\d{4}-\d\d?-\d\d?|\d\d?-\d\d?-\d{4})( +\d\d?:\d\d?:\d\d?)?') AS well_formed,
           regexp_matches(item, '^\d{4}') AS year_first,
           try_cast(regexp_extract_all(item, '\d+') AS INT[]) || [0, 0, 0] AS f
    FROM items
), moments AS (
    SELECT raw,
           if(year_first, f[1], f[3]) AS y,
           CASE WHEN well_formed AND y BETWEEN 1900 AND 2199 AND f[4] < 24 AND f[5] < 60 AND f[6] < 60 THEN
               try_cast(printf('%d-%02d-%02d %02d:%02d:%02d', y, f[2], if(year_first, f[3], f[1]), f[4], f[5], f[6])
                        AS TIMESTAMP)
           END AS moment
    FROM fields
)
SELECT raw, max(moment) AS moment FROM moments GROUP BY raw HAVING count(moments.moment) = count(*)
