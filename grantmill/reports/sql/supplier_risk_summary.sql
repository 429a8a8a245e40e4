-- Each supplier's reach, refusals, rank and latest accounts.
-- uses: kept_lines, sole_applications, clean_company_accounts
SELECT s.*, rank() OVER (PARTITION BY s.agency ORDER BY refused_amount DESC) AS refused_rank,
       ano AS last_ano, mscore AS last_mscore
FROM (
    SELECT agency, nif_fornecedor, count(*) AS n_lines, count(DISTINCT n_proj) AS n_projects,
           count(DISTINCT applicant) AS n_applicants, coalesce(sum(claimed), 0)::DOUBLE AS total_desp_eleg,
           count(*) FILTER (is_sampled) AS n_sampled, count(*) FILTER (is_sampled AND is_ineligible) AS n_ineligible,
           n_ineligible / nullif(n_sampled, 0) AS ineligible_rate,
           sum(if(is_sampled, refused, 0))::DOUBLE AS refused_amount
    FROM kept_lines LEFT JOIN sole_applications USING (agency, n_proj)
    WHERE nif_fornecedor <> '0'
    GROUP BY agency, nif_fornecedor
) s
LEFT JOIN (SELECT * FROM clean_company_accounts QUALIFY ano = max(ano) OVER (PARTITION BY agency, nif)) a
    ON a.agency = s.agency AND a.nif = nif_fornecedor
