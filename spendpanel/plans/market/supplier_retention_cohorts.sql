-- uses: purchases, supplier_tenure_spells
WITH cohorts AS (
    SELECT first_year, count(*) AS n_started FROM supplier_tenure_spells GROUP BY first_year
)
SELECT first_year, fiscal_year, count(*) AS n_lasting, count(*) / n_started AS retention
FROM purchases
JOIN supplier_tenure_spells USING (municipality, supplier)
JOIN cohorts USING (first_year)
WHERE fiscal_year BETWEEN first_year AND last_year
GROUP BY first_year, fiscal_year, n_started
