-- uses: staffing_sales
SELECT supplier, sum(revenue)::DOUBLE AS total_revenue,
    row_number() OVER (ORDER BY sum(revenue) DESC, supplier NULLS LAST) AS revenue_rank
FROM staffing_sales
GROUP BY supplier
