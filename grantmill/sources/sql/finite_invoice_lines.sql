-- Invoice rows with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(doc_valor), doc_valor, NULL) AS doc_valor,
    if(isfinite(desp_valor), desp_valor, NULL) AS desp_valor,
    if(isfinite(desp_inv), desp_inv, NULL) AS desp_inv,
    if(isfinite(desp_eleg), desp_eleg, NULL) AS desp_eleg,
    if(isfinite(quit_eleg), quit_eleg, NULL) AS quit_eleg,
    if(isfinite(pg_valor), pg_valor, NULL) AS pg_valor,
    if(isfinite(an_eleg_v), an_eleg_v, NULL) AS an_eleg_v
)
FROM invoice_lines
