-- The last distinct description of each field name.
WITH descriptions AS (
    SELECT 1 AS side, entry_no, campo_fonte AS campo, ficheiro_fonte AS ficheiro, tipo_fonte AS tipo,
           descricao_fonte AS descricao, agencia, nivel_analise, NULL::INT AS pode_ser_feature
    FROM field_docs
    UNION ALL
    SELECT 2, entry_no, campo_destino, ficheiro_destino, tipo_destino, descricao_destino, agencia, nivel_analise,
           pode_ser_feature
    FROM field_docs
), first_places AS (
    SELECT * FROM descriptions
    QUALIFY row_number() OVER (
        PARTITION BY campo, ficheiro, tipo, descricao, agencia, nivel_analise, pode_ser_feature ORDER BY side, entry_no
    ) = 1
)
SELECT * EXCLUDE (side, entry_no)
FROM first_places
WHERE campo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campo ORDER BY side DESC, entry_no DESC) = 1
