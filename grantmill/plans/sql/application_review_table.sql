-- The scores of each project's latest approving review, unless its rows clash.
-- uses: finite_application_reviews
SELECT agency, n_proj, parecer AS projs_aprov_prom, pontuacao AS faci_pont,
       crit_a AS faci_pont_a, crit_b AS faci_pont_b, crit_c AS faci_pont_c, crit_d AS faci_pont_d
FROM (
    SELECT DISTINCT * FROM finite_application_reviews
    WHERE parecer = 'E'
    QUALIFY n_doc = max(n_doc) OVER (PARTITION BY agency, n_proj)
)
QUALIFY count(*) OVER (PARTITION BY agency, n_proj) = 1
