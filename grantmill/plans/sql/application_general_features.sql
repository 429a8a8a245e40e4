-- Tax number checks, size, places and age from each sole application.
-- uses: sole_applications, date_readings
SELECT agency, n_proj, ano_cand, nat_jur,
       applicant AS nif_promotor,
       (prom <> 'invalid')::INT AS nif_prom_valido,
       (prom = 'singular')::INT AS tipo_prom_singular,
       (prom = 'estrangeiro')::INT AS tipo_prom_estrangeiro,
       (prom = 'coletivo')::INT AS tipo_prom_coletivo,
       (prom = 'outro')::INT AS tipo_prom_outro,
       coalesce(consultant, '0') AS nif_consultora,
       (consultant IS NOT NULL)::INT AS apresenta_consultora,
       (consul <> 'invalid')::INT AS nif_consul_valido,
       (consul = 'singular')::INT AS tipo_consul_singular,
       (consul = 'estrangeiro')::INT AS tipo_consul_estrangeiro,
       (consul = 'coletivo')::INT AS tipo_consul_coletivo,
       (consul = 'outro')::INT AS tipo_consul_outro,
       CASE dimensao WHEN '1' THEN 'Micro' WHEN '2' THEN 'Pequena' WHEN '3' THEN 'Média' WHEN '4' THEN 'Não PME'
                     ELSE dimensao END AS dimensao_emp,
       concelho_promotor AS loc_investimento,
       concelho_resumo AS loc_sede,
       year(least(founded.moment, started.moment))::INT AS ano_abertura,
       ano_cand - ano_abertura AS anos_ate_cand,
       (anos_ate_cand <= 0)::INT AS emp_recente,
       (anos_ate_cand <= 3)::INT AS emp_menos_3_anos_cand,
       (anos_ate_cand <= 4)::INT AS emp_menos_4_anos_cand
FROM (
    SELECT *,
           if(applicant IS NULL, NULL, coalesce(applicant_kind, 'invalid')) AS prom,
           coalesce(consultant_kind, 'invalid') AS consul
    FROM sole_applications
)
LEFT JOIN date_readings founded ON founded.raw = dt_const
LEFT JOIN date_readings started ON started.raw = dt_inicio_act
