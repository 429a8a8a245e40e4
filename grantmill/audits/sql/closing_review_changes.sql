-- The kept lines that differ between agency a's last interim and last closing review.
-- uses: finite_invoice_lines, tax_numbers
WITH latest AS (
    SELECT DISTINCT * EXCLUDE (n_doc, loaded_at)
    FROM finite_invoice_lines
    WHERE agency = 'a' AND familia IN ('appi', 'facie') AND regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?')
    QUALIFY rank() OVER (PARTITION BY n_proj, familia ORDER BY split_part(n_doc, '_', 1)::BIGINT DESC) = 1
), kept AS (
    SELECT agency, n_proj, familia, n_linha, coalesce(nif, '0') AS supplier, desp_eleg, an_eleg_v
    FROM latest LEFT JOIN tax_numbers ON raw = doc_nif
    WHERE tipo IN ('FT', 'VE', 'CL') AND c_an IS DISTINCT FROM 'X' AND n_linha IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY n_proj, familia, n_linha) = 1
), compared AS (
    SELECT * FROM kept QUALIFY count(DISTINCT familia) OVER (PARTITION BY n_proj) = 2
)
SELECT agency, n_proj, n_linha,
       CASE WHEN o.supplier IS NULL THEN 'added' WHEN n.supplier IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.supplier AS old_supplier, n.supplier AS new_supplier,
       o.desp_eleg AS old_desp_eleg, n.desp_eleg AS new_desp_eleg,
       o.an_eleg_v AS old_an_eleg_v, n.an_eleg_v AS new_an_eleg_v
FROM (SELECT * FROM compared WHERE familia = 'appi') o
FULL JOIN (SELECT * FROM compared WHERE familia = 'facie') n USING (agency, n_proj, n_linha)
WHERE o.supplier IS DISTINCT FROM n.supplier
   OR o.desp_eleg IS DISTINCT FROM n.desp_eleg
   OR o.an_eleg_v IS DISTINCT FROM n.an_eleg_v
