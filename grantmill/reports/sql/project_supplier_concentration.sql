-- How each project's spend is spread over its suppliers.
-- uses: kept_lines
WITH spend AS (
    SELECT agency, n_proj, nif_fornecedor, sum(claimed) AS amount,
           count(*) OVER (PARTITION BY agency, nif_fornecedor) = 1 AS is_exclusive
    FROM kept_lines
    WHERE nif_fornecedor <> '0'
    GROUP BY agency, n_proj, nif_fornecedor
)
SELECT agency, n_proj, count(*) AS n_suppliers, sum(amount)::DOUBLE AS total_desp_eleg,
       first(nif_fornecedor ORDER BY amount DESC, nif_fornecedor) AS top_supplier,
       max(share) AS top_share, sum(share * share) AS concentration, sum(if(is_exclusive, share, 0)) AS exclusive_share
FROM (SELECT *, amount::DOUBLE / (sum(amount) OVER (PARTITION BY agency, n_proj))::DOUBLE AS share
      FROM spend WHERE amount > 0)
GROUP BY ALL
