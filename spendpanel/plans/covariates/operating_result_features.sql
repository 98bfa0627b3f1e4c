-- uses: operating_result_cells
-- Sums are whole billionths, rounded half-even to hundredths.
WITH sums AS (
    SELECT mun_name, fiscal_year, 10000000 AS d,
        coalesce(sum((counted_value::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT), 0) AS n
    FROM operating_result_cells GROUP BY mun_name, fiscal_year
), totals AS (
    SELECT mun_name, fiscal_year,
        (sign(n) * (abs(n) // d + (2 * (abs(n) % d) + abs(n) // d % 2 > d)::INT))::DOUBLE / 100
            AS total_value
    FROM sums
)
SELECT *, (total_value > 0)::INT AS surplus, (total_value >= 0)::INT AS surplus_ge0,
    lag((total_value > 0)::INT) OVER (PARTITION BY mun_name ORDER BY fiscal_year) AS surplus_lag1
FROM totals
