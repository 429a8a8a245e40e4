-- Refusal rates by expense group and kind of sample, with subtotals.
-- uses: kept_lines, investment_class_groups
SELECT agency, coalesce(expense_group, 'all') AS classe_grupo, coalesce(kind, 'all') AS sample_kind,
       count(*) AS n_lines, count(DISTINCT n_proj) AS n_projects, count(*) FILTER (is_ineligible) AS n_ineligible,
       n_ineligible / n_lines AS ineligible_rate,
       coalesce(sum(claimed), 0)::DOUBLE AS total_desp_eleg, sum(refused)::DOUBLE AS refused_amount
FROM (
    SELECT l.*, coalesce(classe_grupo, 'nulo') AS expense_group, if(an_vd_v = 'A', 'random', 'other') AS kind
    FROM kept_lines l
    LEFT JOIN investment_class_groups i
        ON i.agency = l.agency AND i.n_proj = l.n_proj AND i.n_doc = l.n_doc
           AND i.n_ordem IS NOT DISTINCT FROM l.n_ordem
    WHERE is_sampled
)
GROUP BY agency, CUBE (expense_group, kind)
