-- uses: loyalty_panel, analysis_sample, model_frame, panel_key_violations
WITH framed AS (
    SELECT mun_name AS municipality, fiscal_year, count(n_rows) > 0 AS repeated,
        count(surplus_lag1) > 0 AS has_surplus
    FROM model_frame LEFT JOIN panel_key_violations USING (mun_key, fiscal_year)
    GROUP BY ALL
)
SELECT municipality, fiscal_year, CASE
    WHEN p.active_lag IS NULL THEN 'first_year'
    WHEN NOT p.active THEN 'inactive'
    WHEN NOT p.active_lag THEN 'previous_inactive'
    WHEN s.loyalty_adj IS NULL THEN 'too_few_years'
    WHEN repeated IS NULL THEN 'no_cost_change'
    WHEN repeated THEN 'repeated_key'
    WHEN NOT has_surplus THEN 'no_surplus'
    ELSE 'used'
END AS outcome
FROM loyalty_panel p
LEFT JOIN analysis_sample s USING (municipality, fiscal_year)
LEFT JOIN framed USING (municipality, fiscal_year)
