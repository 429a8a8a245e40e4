-- The implausible payment dates with their repairs.
-- uses: line_dates, sole_applications
WITH implausible AS (
    SELECT agency, n_proj, n_linha, data_pagamento AS old_pagamento,
           CASE WHEN year(data_pagamento) + 10 >= ano_cand AND year(data_pagamento) + 10 < 2020 THEN 1
                WHEN ano_cand = 2020 THEN 2
                WHEN year(data_fatura) >= ano_cand THEN 3
                ELSE 4 END AS rule_no,
           [year(data_pagamento) + 10, ano_cand, year(data_fatura), ano_cand][rule_no] AS new_year
    FROM line_dates JOIN sole_applications USING (agency, n_proj)
    WHERE data_pagamento < data_fatura AND year(data_pagamento) < ano_cand
)
SELECT agency, n_proj, n_linha, old_pagamento,
       CASE WHEN new_year <= 2199
            THEN (new_year || replace(strftime(old_pagamento, '-%m-%d %H:%M:%S'), '-02-29', '-02-28'))::TIMESTAMP
       END AS data_pagamento,
       rule_no
FROM implausible
