-- Each sole application with the features of all annexes.
-- uses: application_general_features, funding_mix, main_activity, partner_features, foreign_sales_flag
-- uses: application_indicators
SELECT * EXCLUDE (raised), coalesce(raised, []) AS indicators
FROM application_general_features
LEFT JOIN funding_mix USING (agency, n_proj)
LEFT JOIN main_activity USING (agency, n_proj)
LEFT JOIN partner_features USING (agency, n_proj)
LEFT JOIN foreign_sales_flag USING (agency, n_proj)
LEFT JOIN (
    SELECT agency, n_proj, list(column_name ORDER BY column_name) AS raised
    FROM application_indicators
    WHERE flag = 1
    GROUP BY ALL
) USING (agency, n_proj)
