-- uses: exact_amounts
SELECT received_at::DATE AS received_day, fiscal_year, count(*) AS n_lines,
    count(*) FILTER (main_area = 'Bemanning') AS n_staffing,
    count(*) FILTER (main_area = 'Bemanning' AND amount IS NULL) AS n_no_amount,
    coalesce(sum(amount) FILTER (main_area = 'Bemanning'), 0)::DOUBLE AS staffing_revenue
FROM exact_amounts
GROUP BY ALL
