-- The least number of payments from an applicant of an annulled project to each company.
-- uses: kept_lines, sole_applications
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT agency, applicant, nif_fornecedor AS supplier
    FROM kept_lines JOIN sole_applications USING (agency, n_proj)
    WHERE nif_fornecedor <> '0'
), reached(agency, nif, n_hops, nearest_nif) USING KEY (agency, nif) AS (
    SELECT DISTINCT agency, applicant, 0, applicant
    FROM sole_applications JOIN project_features USING (agency, n_proj)
    WHERE applicant IS NOT NULL AND origem = 'annulments' AND anulado = 1
    UNION ALL
    (
        SELECT l.agency, supplier, min(n_hops) + 1, min(nearest_nif)
        FROM reached r JOIN links l ON l.agency = r.agency AND l.applicant = r.nif
        WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.agency = l.agency AND seen.nif = l.supplier)
        GROUP BY ALL
    )
)
SELECT * FROM reached
