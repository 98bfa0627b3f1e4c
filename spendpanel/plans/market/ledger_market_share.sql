-- uses: staffing_sales
-- The share is rounded half-even in whole numbers, so that ties are exact.
WITH totals AS (
    SELECT *,
        sum(revenue) OVER (PARTITION BY fiscal_year, municipality) AS total FROM staffing_sales
), whole AS (
    SELECT *, abs(revenue * 100)::HUGEINT * 10000 AS n, nullif(abs(total * 100)::HUGEINT, 0) AS d
    FROM totals
)
SELECT supplier, fiscal_year, municipality, revenue::DOUBLE AS revenue,
    total::DOUBLE AS total_revenue,
    (sign(revenue) * sign(total) * (n // d + (2 * (n % d) + n // d % 2 > d)::INT))::DOUBLE / 10000
        AS market_share
FROM whole
