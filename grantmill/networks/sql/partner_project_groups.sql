-- Groups of projects, by following every shared partner.
-- uses: partner_rows
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT agency, x.n_proj, y.n_proj AS other FROM partner_rows x JOIN partner_rows y USING (agency, nif)
), reachable(agency, n_proj, origin) AS (
    SELECT agency, n_proj, n_proj FROM partner_rows
    UNION
    SELECT agency, other, origin FROM reachable JOIN links USING (agency, n_proj) WHERE origin < other
), members AS (
    SELECT agency, n_proj, min(origin) AS group_proj FROM reachable GROUP BY ALL
)
SELECT *
FROM members
JOIN (
    SELECT agency, group_proj, count(DISTINCT n_proj) AS n_projects, count(DISTINCT nif) AS n_partners
    FROM members JOIN partner_rows USING (agency, n_proj)
    GROUP BY ALL
) USING (agency, group_proj)
