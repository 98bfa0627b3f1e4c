-- uses: staffing_lines
SELECT 'detail' AS grain, supplier, fiscal_year, municipality, function_area, county,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM staffing_lines GROUP BY ALL
UNION ALL
SELECT 'supplier_market', supplier, fiscal_year, municipality, NULL, NULL, coalesce(sum(amount), 0)
FROM staffing_lines GROUP BY supplier, fiscal_year, municipality
UNION ALL
SELECT 'market', NULL, fiscal_year, municipality, NULL, NULL, coalesce(sum(amount), 0)
FROM staffing_lines GROUP BY fiscal_year, municipality
UNION ALL
SELECT 'supplier', supplier, NULL, NULL, NULL, NULL, coalesce(sum(amount), 0)
FROM staffing_lines GROUP BY supplier
