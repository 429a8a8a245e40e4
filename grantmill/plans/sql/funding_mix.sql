-- Own capital, self-financing and loans as percent of their total.
WITH amounts AS (
    SELECT agency, n_proj, rubrica,
           unnest([val_p1, val_0, val_1, val_2, val_3, val_4, val_5, val_6, val_7]) AS amount
    FROM funding_lines
    WHERE rubrica IN (1, 2, 4)
), in_cents AS (
    SELECT *, round(if(isfinite(amount), amount, 0) * 100)::HUGEINT AS cents FROM amounts
), hundredths AS (
    SELECT agency, n_proj,
           sum(cents) FILTER (rubrica = 1) * 10000 / nullif(sum(cents), 0) AS cap_proprios_calc,
           sum(cents) FILTER (rubrica = 2) * 10000 / nullif(sum(cents), 0) AS autofinanciamento_calc,
           sum(cents) FILTER (rubrica = 4) * 10000 / nullif(sum(cents), 0) AS financiamentos_calc
    FROM in_cents
    GROUP BY ALL
)
SELECT agency, n_proj, coalesce(round_even(COLUMNS('^(.*_calc)$'), 0) / 100, 0) + 0 AS '\1' FROM hundredths
