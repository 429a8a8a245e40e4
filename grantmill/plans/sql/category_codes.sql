-- Dense codes of four categories of each kept line.
-- uses: kept_lines
SELECT agency, n_proj, n_linha,
       dense_rank() OVER (PARTITION BY agency ORDER BY nif_fornecedor) - 1 AS supplier_code,
       if(doc_pais IS NULL, 0, dense_rank() OVER (PARTITION BY agency ORDER BY doc_pais NULLS LAST)) - 1
           AS doc_pais_code,
       if(poc_conta IS NULL, 0, dense_rank() OVER (PARTITION BY agency ORDER BY poc_conta NULLS LAST)) - 1
           AS poc_conta_code,
       if(cert_sn IS NULL, 0, dense_rank() OVER (PARTITION BY agency ORDER BY cert_sn NULLS LAST)) - 1 AS cert_sn_code
FROM kept_lines
