-- uses: cost_cells
WITH totals AS (
    SELECT mun_name, fiscal_year, sum(cost) AS total_cost FROM cost_cells GROUP BY ALL
), lagged AS (
    SELECT *, lag(total_cost) OVER w AS total_cost_lag1,
        total_cost - lag(total_cost) OVER w AS hcpi_diff,
        if(lag(total_cost) OVER w > 0, total_cost / lag(total_cost) OVER w - 1, NULL) AS hcpi_pct,
        if(row_number() OVER w > 2, stddev_samp(total_cost) OVER (w ROWS 2 PRECEDING), NULL)
            AS hcpi_vol3
    FROM totals
    WINDOW w AS (PARTITION BY mun_name ORDER BY fiscal_year)
)
SELECT *, trim(regexp_replace(lower(mun_name), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS mun_key,
    abs(hcpi_pct) AS hcpi_change
FROM lagged
