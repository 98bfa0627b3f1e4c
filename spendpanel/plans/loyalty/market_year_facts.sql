-- uses: report_lines
WITH facts AS (
    SELECT municipality, fiscal_year, count(*) AS num_suppliers,
        max(total_revenue) FILTER (NOT isnan(total_revenue)) AS largest
    FROM report_lines WHERE kept GROUP BY ALL
)
SELECT * EXCLUDE (largest), if(isfinite(largest), largest, NULL) AS total_revenue FROM facts
