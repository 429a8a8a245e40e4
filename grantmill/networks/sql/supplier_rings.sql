-- Linked suppliers with their rings, by following every link.
-- uses: kept_lines, supplier_pairs
WITH RECURSIVE present AS (
    SELECT DISTINCT agency, n_proj, nif_fornecedor AS nif FROM kept_lines WHERE nif_fornecedor <> '0'
), reach AS (
    SELECT agency, nif, count(*) AS n FROM present GROUP BY ALL
), links AS MATERIALIZED (
    SELECT p.agency, nif_x, nif_y
    FROM supplier_pairs p
    JOIN reach x ON x.agency = p.agency AND x.nif = nif_x
    JOIN reach y ON y.agency = p.agency AND y.nif = nif_y
    WHERE n_projects >= 2 AND n_projects * 5 >= x.n AND n_projects * 5 >= y.n
), reachable(agency, nif, origin) AS (
    SELECT agency, nif_x, nif_x FROM links
    UNION
    SELECT l.agency, nif_y, origin FROM reachable r JOIN links l ON l.agency = r.agency AND nif_x = nif
    WHERE origin < nif_y
), members AS (
    SELECT agency, nif, min(origin) AS ring_nif FROM reachable GROUP BY ALL
), joint AS (
    SELECT agency, ring_nif, n_proj FROM members JOIN present USING (agency, nif) GROUP BY ALL HAVING count(*) > 1
)
SELECT agency, nif AS nif_fornecedor,
       (SELECT count(*) FROM links l WHERE l.agency = m.agency AND nif_x = m.nif) AS n_links,
       ring_nif, count(*) OVER (PARTITION BY agency, ring_nif) AS ring_size,
       (SELECT count(*) FROM joint j WHERE j.agency = m.agency AND j.ring_nif = m.ring_nif) AS ring_projects
FROM members m
