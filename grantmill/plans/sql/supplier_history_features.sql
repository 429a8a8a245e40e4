-- Each kept line's supplier as the kept lines showed it before the line arrived, worked out anew for every moment.
-- uses: finite_invoice_lines, kept_lines, tax_numbers
WITH asking AS (
    SELECT agency, n_proj, n_linha, nif_fornecedor, min(loaded_at) AS first_loaded_at
    FROM kept_lines JOIN invoice_lines USING (agency, n_proj, n_linha)
    GROUP BY ALL
), current_then AS (
    SELECT DISTINCT * EXCLUDE (n_doc, loaded_at, y) REPLACE (x::BIGINT AS x)
    FROM (
        SELECT *, split_part(n_doc, '_', 1) AS x, coalesce(nullif(split_part(n_doc, '_', 2), ''), '0') AS y
        FROM finite_invoice_lines JOIN (SELECT DISTINCT agency, first_loaded_at FROM asking) USING (agency)
        WHERE loaded_at < first_loaded_at AND regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?')
          AND (familia = 'appi' OR (agency = 'a' AND familia = 'facie'))
        QUALIFY if(agency = 'a',
                   rank() OVER (PARTITION BY agency, first_loaded_at, n_proj ORDER BY familia = 'facie' DESC, x::BIGINT DESC),
                   rank() OVER (PARTITION BY agency, first_loaded_at, n_proj ORDER BY x DESC, y DESC)) = 1
    )
), kept_then AS (
    SELECT agency, first_loaded_at, n_proj AS project, coalesce(t.nif, '0') AS nif_fornecedor,
           desp_eleg::DECIMAL(18, 2) AS claimed, amostra IS NOT NULL OR an_vd_v IS NOT NULL AS is_sampled,
           desp_eleg > an_eleg_v OR (an_eleg_v IS NULL AND desp_eleg IS NOT NULL AND an_eleg_e IN ('N', '?')) AS is_ineligible
    FROM current_then LEFT JOIN tax_numbers t ON t.raw = doc_nif
    WHERE tipo IN ('FT', 'VE', 'CL') AND c_an IS DISTINCT FROM 'X' AND n_linha IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY agency, first_loaded_at, n_proj, n_linha) = 1
)
SELECT agency, n_proj, n_linha, nif_fornecedor, first_loaded_at,
       count(project) AS n_lines_before,
       count(DISTINCT project) AS n_projects_before,
       count(*) FILTER (is_sampled) AS n_sampled_before,
       count(*) FILTER (is_sampled AND is_ineligible) AS n_ineligible_before,
       coalesce(sum(claimed), 0)::DOUBLE AS total_desp_eleg_before,
       n_ineligible_before / nullif(n_sampled_before, 0) AS ineligible_rate_before
FROM asking LEFT JOIN kept_then USING (agency, first_loaded_at, nif_fornecedor)
GROUP BY agency, n_proj, n_linha, nif_fornecedor, first_loaded_at
