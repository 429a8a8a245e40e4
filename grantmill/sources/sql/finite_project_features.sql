-- Supplied feature rows with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(investimento), investimento, NULL) AS investimento,
    if(isfinite(incentivo), incentivo, NULL) AS incentivo,
    if(isfinite(tm_semelhanca), tm_semelhanca, NULL) AS tm_semelhanca,
    if(isfinite(tm_clareza), tm_clareza, NULL) AS tm_clareza,
    if(isfinite(tm_novidade), tm_novidade, NULL) AS tm_novidade
)
FROM project_features
