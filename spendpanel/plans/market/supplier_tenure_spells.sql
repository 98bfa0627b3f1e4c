-- uses: purchases
WITH starts AS (
    SELECT municipality, supplier, fiscal_year AS first_year
    FROM purchases
    ANTI JOIN (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM purchases)
        USING (municipality, supplier, fiscal_year)
), placed AS (
    SELECT municipality, supplier, fiscal_year, revenue, max(first_year) AS first_year
    FROM purchases JOIN starts USING (municipality, supplier)
    WHERE first_year <= fiscal_year
    GROUP BY ALL
)
SELECT municipality, supplier, first_year, max(fiscal_year) AS last_year, count(*)::INT AS n_years,
    sum(revenue)::DOUBLE AS revenue,
    max(fiscal_year) = (SELECT max(fiscal_year) FROM purchases) AS ongoing
FROM placed
GROUP BY municipality, supplier, first_year
