-- uses: staffing_lines
WITH sales AS (
    SELECT regexp_replace(upper(municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        AS buyer,
        function_area, fiscal_year, supplier, sum(amount) AS sold
    FROM staffing_lines
    WHERE municipality IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
), weights AS (
    SELECT *, sold::DOUBLE / (sum(sold) OVER market)::DOUBLE AS weight
    FROM sales
    WINDOW market AS (PARTITION BY buyer, function_area, fiscal_year)
)
SELECT t.buyer AS municipality, t.function_area, t.fiscal_year, count(*) AS n_suppliers,
    sum(t.sold)::DOUBLE AS revenue, sum(least(t.weight, coalesce(p.weight, 0))) AS loyalty
FROM weights t
LEFT JOIN weights p ON p.buyer = t.buyer AND p.fiscal_year = t.fiscal_year - 1
    AND p.function_area IS NOT DISTINCT FROM t.function_area
    AND p.supplier IS NOT DISTINCT FROM t.supplier
SEMI JOIN weights e ON e.buyer = t.buyer AND e.fiscal_year = t.fiscal_year - 1
    AND e.function_area IS NOT DISTINCT FROM t.function_area
GROUP BY ALL
