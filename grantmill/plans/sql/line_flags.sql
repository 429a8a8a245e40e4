-- Sampling, supplier and closing flags of each kept line.
-- uses: kept_lines
SELECT agency, n_proj, n_linha, nif_fornecedor,
       is_sampled::INT AS em_amostra,
       (an_vd_v IS NOT DISTINCT FROM 'A')::INT AS amostra_aleatoria,
       em_amostra - amostra_aleatoria AS amostra_outra_razao,
       CASE WHEN doc_pais NOT IN ('', 'nan', '<NA>') THEN (doc_pais = 'PT')::INT END AS fornec_pt,
       (supplier_kind IS NOT NULL OR fornec_pt IS NOT DISTINCT FROM 0)::INT AS nif_fornec_valido,
       (supplier_kind IS NOT DISTINCT FROM 'singular')::INT AS tipo_fornec_singular,
       1 - fornec_pt AS tipo_fornec_estrangeiro,
       (supplier_kind IS NOT DISTINCT FROM 'coletivo')::INT AS tipo_fornec_coletivo,
       (supplier_kind IS NOT DISTINCT FROM 'outro')::INT AS tipo_fornec_outro,
       EXISTS (FROM expense_reviews r WHERE r.agency = l.agency AND r.n_proj = l.n_proj AND r.familia = 'facie')::INT
           AS em_encerramento
FROM kept_lines l
