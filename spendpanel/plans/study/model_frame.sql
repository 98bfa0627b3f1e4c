-- uses: analysis_sample, cost_features, operating_result_features
WITH observed AS (
    SELECT *, trim(regexp_replace(lower(municipality), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS mun_key
    FROM analysis_sample
), results AS (
    SELECT *, trim(regexp_replace(lower(mun_name), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS mun_key
    FROM operating_result_features
)
SELECT mun_key, municipality AS mun_name, fiscal_year, loyalty_adj, log_num_suppliers,
    surplus_lag1, hcpi_change
FROM observed
LEFT JOIN results USING (mun_key, fiscal_year)
LEFT JOIN cost_features USING (mun_key, fiscal_year)
WHERE hcpi_change IS NOT NULL
