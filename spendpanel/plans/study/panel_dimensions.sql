-- uses: model_frame, panel_key_violations
WITH panel AS (
    SELECT *, count(*) OVER (PARTITION BY mun_key) AS own_years
    FROM model_frame ANTI JOIN panel_key_violations USING (mun_key, fiscal_year)
)
SELECT count(*) AS n_rows, count(DISTINCT mun_key) AS n_municipalities,
    count(DISTINCT fiscal_year) AS n_years, min(own_years) AS min_years,
    max(own_years) AS max_years,
    count(*) = count(DISTINCT mun_key) * count(DISTINCT fiscal_year) AS balanced
FROM panel
