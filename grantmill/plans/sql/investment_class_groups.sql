-- The current investment items that do not clash, with their expense groups.
WITH items AS (
    SELECT *, split_part(n_doc, '_', 1) AS x, coalesce(nullif(split_part(n_doc, '_', 2), ''), '0') AS y
    FROM investment_lines
    WHERE regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?') AND (familia = 'appi' OR (agency = 'a' AND familia = 'facie'))
    QUALIFY if(agency = 'a',
               rank() OVER (PARTITION BY agency, n_proj ORDER BY familia = 'facie' DESC, x::BIGINT DESC),
               rank() OVER (PARTITION BY agency, n_proj ORDER BY x DESC, y DESC)) = 1
)
SELECT *, coalesce(if(agency = 'a',
    CASE WHEN classe IN (411, 412) THEN 'Construção / Remodelação de Edifícios'
         WHEN classe IN (220, 320) OR classe BETWEEN 331 AND 335
             THEN 'Estudos, Diagnósticos, Licenças e Serviços de Engenharia'
         WHEN classe = 110 THEN 'Máquinas e Equipamentos'
         WHEN classe IN (120, 230) THEN 'Software e Equipamentos Informáticos' END,
    CASE WHEN classe = 330 THEN 'Campanhas'
         WHEN classe = 130 THEN 'Contratacao de Técnicos'
         WHEN classe = 352 THEN 'Estudos e Diagnósticos'
         WHEN classe IN (211, 212, 221, 222, 231, 232) THEN 'Feiras e Exposicoes'
         WHEN classe BETWEEN 381 AND 383 THEN 'Presença na Web'
         WHEN classe BETWEEN 311 AND 313 OR classe BETWEEN 321 AND 324 THEN 'Prospeção' END
), 'Outras Despesas') AS classe_grupo
FROM (SELECT DISTINCT agency, n_proj, n_ordem, x::BIGINT AS n_doc, classe FROM items)
QUALIFY count(*) OVER (PARTITION BY agency, n_proj, n_ordem) = 1
