-- uses: purchases
WITH weights AS (
    SELECT *, revenue::DOUBLE / (sum(revenue) OVER market)::DOUBLE AS weight,
        row_number() OVER (market ORDER BY revenue DESC) AS place
    FROM purchases
    WINDOW market AS (PARTITION BY municipality, fiscal_year)
)
SELECT municipality, fiscal_year, count(*) AS n_suppliers, sum(weight * weight) AS hhi,
    max(weight) AS largest_share, sum(weight) FILTER (place <= 4) AS top_four_share
FROM weights
GROUP BY ALL
