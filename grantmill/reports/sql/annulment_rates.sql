-- Annulment rates by the applicant's profile; financial autonomy is the sixth ratio.
-- uses: annulment_feature_table, application_general_features
SELECT agency, ano_cand, dimensao_emp, emp_menos_3_anos_cand, apresenta_consultora,
       count(*) AS n_projects, count(*) FILTER (anulado = 1) AS n_annulled, avg(anulado) AS annulled_rate,
       coalesce(sum(incentivo::DECIMAL(18, 2)) FILTER (anulado = 1), 0)::DOUBLE AS annulled_incentivo,
       quantile_cont(prom_ratios_t1[6], 0.5) AS median_autonomia
FROM annulment_feature_table JOIN application_general_features USING (agency, n_proj)
WHERE anulado IN (0, 1)
GROUP BY ALL
