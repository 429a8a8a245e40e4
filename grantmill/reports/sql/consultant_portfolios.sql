-- Each consultant's projects, their spend and their most common supplier.
-- uses: sole_applications, kept_lines
WITH advised AS (
    SELECT agency, n_proj, consultant,
           EXISTS (FROM application_reviews r WHERE r.agency = a.agency AND r.n_proj = a.n_proj AND parecer = 'E')
               AS is_approved,
           EXISTS (FROM project_features f
                   WHERE f.agency = a.agency AND f.n_proj = a.n_proj AND origem = 'annulments' AND anulado = 1)
               AS is_annulled
    FROM sole_applications a
    WHERE consultant IS NOT NULL
), by_supplier AS (
    SELECT agency, consultant, nif_fornecedor, sum(claimed) AS amount, count(DISTINCT n_proj) AS n
    FROM advised JOIN kept_lines USING (agency, n_proj)
    GROUP BY ALL
)
SELECT agency, consultant AS nif_consultora, n_projects, n_approved, n_annulled,
       coalesce(sum(amount), 0)::DOUBLE AS total_desp_eleg,
       coalesce(sum(amount) FILTER (nif_fornecedor = consultant), 0)::DOUBLE AS own_desp_eleg,
       first(nif_fornecedor ORDER BY n DESC, nif_fornecedor) FILTER (nif_fornecedor NOT IN (consultant, '0'))
           AS top_supplier,
       coalesce(max(n) FILTER (nif_fornecedor NOT IN (consultant, '0')), 0) AS top_supplier_projects
FROM (
    SELECT agency, consultant, count(*) AS n_projects, count(*) FILTER (is_approved) AS n_approved,
           count(*) FILTER (is_annulled) AS n_annulled
    FROM advised
    GROUP BY ALL
)
LEFT JOIN by_supplier USING (agency, consultant)
GROUP BY ALL
