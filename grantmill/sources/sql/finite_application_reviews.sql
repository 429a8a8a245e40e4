-- Application reviews with NaN and infinities as null.
SELECT agency, n_proj, n_doc, parecer,
       if(isfinite(COLUMNS('^(pontuacao|crit_.)$')), COLUMNS('^(pontuacao|crit_.)$'), NULL) AS '\1'
FROM application_reviews
