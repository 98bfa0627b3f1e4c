-- uses: purchases
WITH shifted AS (
    SELECT supplier, municipality, fiscal_year + 1 AS fiscal_year, revenue AS earlier FROM purchases
)
SELECT supplier, fiscal_year,
    count(*) FILTER (earlier IS NULL) AS n_won,
    count(revenue - earlier) AS n_kept,
    count(*) FILTER (revenue IS NULL) AS n_lost,
    coalesce(sum(revenue) FILTER (earlier IS NULL), 0)::DOUBLE AS won_revenue,
    coalesce(sum(revenue - earlier), 0)::DOUBLE AS kept_change,
    coalesce(sum(earlier) FILTER (revenue IS NULL), 0)::DOUBLE AS lost_revenue
FROM purchases FULL JOIN shifted USING (supplier, municipality, fiscal_year)
WHERE fiscal_year <= (SELECT max(fiscal_year) FROM purchases)
GROUP BY ALL
