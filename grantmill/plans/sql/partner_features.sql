-- Each project's partner rows, and whether a partner is in other projects too.
-- uses: partner_rows
SELECT agency, n_proj, count(*) AS socios, (max(reach) > 1)::INT AS pares_socios_dif_projs, 1 AS apresenta_socios
FROM (SELECT *, count(DISTINCT n_proj) OVER (PARTITION BY agency, nif) AS reach FROM partner_rows)
GROUP BY agency, n_proj
