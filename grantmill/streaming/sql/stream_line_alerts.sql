-- The alerts that any row of a line raises.
-- uses: sole_applications, partner_rows, tax_numbers, date_readings
WITH tested AS (
    SELECT l.agency, l.n_proj, n_linha,
           a.n_proj IS NULL AS no_application,
           doc_pais = 'PT' AND t.is_valid IS NOT TRUE AS invalid_supplier,
           t.nif = a.consultant AS supplier_is_consultant,
           EXISTS (FROM partner_rows p WHERE p.agency = l.agency AND p.n_proj = l.n_proj AND p.nif = t.nif)
               AS supplier_is_partner,
           invoiced.moment < started.moment AS before_project
    FROM invoice_lines l
    LEFT JOIN sole_applications a ON a.agency = l.agency AND a.n_proj = l.n_proj
    LEFT JOIN tax_numbers t ON t.raw = doc_nif
    LEFT JOIN date_readings invoiced ON invoiced.raw = doc_data
    LEFT JOIN date_readings started ON started.raw = dt_inicio
    WHERE n_linha IS NOT NULL AND tipo IN ('FT', 'VE', 'CL') AND c_an IS DISTINCT FROM 'X'
)
SELECT DISTINCT agency, n_proj, n_linha, alert_name
FROM tested UNPIVOT (is_raised FOR alert_name IN (COLUMNS(* EXCLUDE (agency, n_proj, n_linha))))
WHERE is_raised
