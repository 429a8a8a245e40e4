-- Each project's spend with related suppliers.
-- uses: kept_lines, sole_applications, partner_rows
WITH spend AS (
    SELECT agency, n_proj, applicant, consultant, nullif(nif_fornecedor, '0') AS supplier,
           coalesce(claimed, 0) AS amount
    FROM kept_lines JOIN sole_applications USING (agency, n_proj)
), marked AS (
    SELECT *,
           EXISTS (FROM partner_rows p WHERE p.agency = l.agency AND p.n_proj = l.n_proj AND p.nif = l.supplier)
               AS is_partner,
           supplier <> applicant AND EXISTS (
               FROM spend o WHERE o.agency = l.agency AND o.applicant = l.supplier AND o.supplier = l.applicant
           ) AS is_mutual
    FROM spend l
)
SELECT agency, n_proj, sum(amount)::DOUBLE AS total_desp_eleg,
       sum(if(supplier = applicant, amount, 0))::DOUBLE AS self_amount,
       sum(if(supplier = consultant, amount, 0))::DOUBLE AS consultant_amount,
       sum(if(is_partner, amount, 0))::DOUBLE AS partner_amount,
       sum(if(is_mutual, amount, 0))::DOUBLE AS mutual_amount,
       sum(if(supplier IN (applicant, consultant) OR is_partner OR is_mutual, amount, 0))::DOUBLE AS related_amount,
       related_amount / nullif(total_desp_eleg, 0) AS related_share
FROM marked
GROUP BY agency, n_proj
