-- The label, the payment delay, the overlaps between roles and the supplier's age.
-- uses: corrected_line_table, kept_lines, sole_applications, partner_rows, clean_company_accounts
WITH parties AS (
    SELECT agency, n_proj, n_linha, is_ineligible, data_fatura, data_pagamento, applicant,
           nullif(c.nif_consultora, '0') AS adviser, nullif(nif_fornecedor, '0') AS supplier
    FROM corrected_line_table c
    JOIN kept_lines USING (agency, n_proj, n_linha)
    LEFT JOIN sole_applications USING (agency, n_proj)
), counted AS (
    SELECT agency, n_proj, n_linha,
           is_ineligible::INT AS inelegivel,
           floor((epoch(data_pagamento) - epoch(data_fatura)) / 86400)::INT AS dias_entre_data_fat_e_pagam,
           coalesce(supplier = adviser, false)::INT AS fornc_e_consult_proj,
           (SELECT nullif(count(DISTINCT o.n_proj), 0) FROM parties o
            WHERE o.agency = l.agency AND o.adviser = l.adviser)
               AS consultora_em_quantos_projs,
           (SELECT count(DISTINCT o.n_proj) FROM parties o WHERE o.agency = l.agency AND o.adviser = l.applicant)
               AS projs_prom_e_consult,
           (SELECT count(DISTINCT o.n_proj) FROM parties o WHERE o.agency = l.agency AND o.supplier = l.applicant)
               AS projs_prom_e_fornec,
           EXISTS (FROM partner_rows p WHERE p.agency = l.agency AND p.n_proj = l.n_proj AND p.nif = l.supplier)::INT
               AS fornc_e_socio_proj,
           year(data_fatura)::INT
               - (SELECT min(ano) FROM clean_company_accounts a WHERE a.agency = l.agency AND a.nif = l.supplier)
               AS anos_ate_fatura
    FROM parties l
)
SELECT *, (anos_ate_fatura <= 3)::INT AS fornc_menos_3_anos FROM counted
