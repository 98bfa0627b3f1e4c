-- uses: population_long, market_year_facts, share_turnover
WITH joined AS (
    SELECT municipality, fiscal_year, coalesce(num_suppliers, 0) AS num_suppliers,
        coalesce(total_revenue, 0) AS total_revenue, inhabitants, tvd, loyalty,
        coalesce(total_revenue > 0, false) AS active
    FROM population_long
    LEFT JOIN market_year_facts USING (municipality, fiscal_year)
    LEFT JOIN share_turnover USING (municipality, fiscal_year)
)
SELECT *, lag(active) OVER w AS active_lag,
    if(active AND lag(active) OVER w, loyalty, NULL) AS loyalty_adj,
    num_suppliers - lag(num_suppliers) OVER w AS delta_num_suppliers,
    if(inhabitants > 0, total_revenue / inhabitants, NULL) AS revenue_per_capita,
    ln(1 + num_suppliers) AS log_num_suppliers
FROM joined
WINDOW w AS (PARTITION BY municipality ORDER BY fiscal_year)
