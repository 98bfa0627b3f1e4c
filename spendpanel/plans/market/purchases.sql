-- uses: staffing_sales
SELECT * FROM staffing_sales
WHERE revenue > 0 AND supplier IS NOT NULL AND municipality IS NOT NULL AND fiscal_year IS NOT NULL
