-- uses: loyalty_panel
SELECT * FROM loyalty_panel
WHERE loyalty_adj IS NOT NULL AND municipality IN (
    SELECT municipality FROM loyalty_panel GROUP BY municipality HAVING count(loyalty_adj) >= 2
)
