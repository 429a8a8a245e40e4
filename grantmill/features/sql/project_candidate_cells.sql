-- One row per feature cell of each approved project, per fill kind, with its column's sparseness.
-- uses: annulment_imputed_tables, project_accounts_cells, application_review_table
WITH cells AS (
    SELECT agency, n_proj, fill_kind, column_name, filled, NULL AS role_name, NULL AS lag, NULL AS place
    FROM (
        SELECT agency, n_proj, fill_kind,
               COLUMNS('^(anulado|investimento|incentivo|postos|.*_falta_ies_t.|tm_.*|emp_.*|nif_.*)$')::DOUBLE
        FROM annulment_imputed_tables
    )
    UNPIVOT INCLUDE NULLS (filled FOR column_name IN (COLUMNS(* EXCLUDE (agency, n_proj, fill_kind))))
    UNION ALL
    SELECT agency, n_proj, fill_kind, column_name, filled, role_name, lag, place
    FROM project_accounts_cells WHERE place > 0
)
SELECT *, count(filled) OVER w * 100 < count(*) OVER w * 95 AS is_sparse
FROM cells SEMI JOIN application_review_table USING (agency, n_proj)
WINDOW w AS (PARTITION BY agency, fill_kind, column_name)
