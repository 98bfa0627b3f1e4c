-- uses: model_frame, panel_key_violations
SELECT * FROM model_frame ANTI JOIN panel_key_violations USING (mun_key, fiscal_year)
WHERE surplus_lag1 IS NOT NULL
