-- uses: staffing_sales
WITH yearly AS (
    SELECT supplier, fiscal_year, sum(revenue)::DOUBLE AS sold,
        (sum(sum(revenue)) OVER (PARTITION BY fiscal_year))::DOUBLE AS total
    FROM staffing_sales WHERE fiscal_year IS NOT NULL GROUP BY supplier, fiscal_year
)
SELECT supplier, fiscal_year, sold AS revenue, sold / nullif(total, 0) AS national_share,
    lag(fiscal_year) OVER w AS previous_year, lag(sold) OVER w AS revenue_lag1,
    if(lag(sold) OVER w > 0, sold / lag(sold) OVER w - 1, NULL) AS revenue_pct,
    if(row_number() OVER w > 2, stddev_samp(sold) OVER (w ROWS 2 PRECEDING), NULL) AS revenue_vol3
FROM yearly
WINDOW w AS (PARTITION BY supplier ORDER BY fiscal_year)
