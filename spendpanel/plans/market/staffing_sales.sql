-- uses: staffing_lines
SELECT supplier, fiscal_year, municipality, coalesce(sum(amount), 0) AS revenue
FROM staffing_lines
GROUP BY ALL
