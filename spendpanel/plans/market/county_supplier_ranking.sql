-- uses: staffing_lines
WITH sales AS (
    SELECT county, fiscal_year, supplier, coalesce(sum(amount), 0) AS sold,
        count(DISTINCT municipality) AS n_municipalities
    FROM staffing_lines GROUP BY ALL
), totals AS (
    SELECT *, sum(sold) OVER (PARTITION BY county, fiscal_year) AS total FROM sales
), whole AS (
    SELECT *, abs(sold * 100)::HUGEINT * 10000 AS n, nullif(abs(total * 100)::HUGEINT, 0) AS d
    FROM totals
)
SELECT county, fiscal_year, supplier, sold::DOUBLE AS revenue,
    (sign(sold) * sign(total) * (n // d + (2 * (n % d) + n // d % 2 > d)::INT))::DOUBLE / 10000
        AS market_share,
    row_number() OVER (PARTITION BY county, fiscal_year ORDER BY sold DESC, supplier NULLS LAST)
        AS revenue_rank,
    n_municipalities
FROM whole
