-- uses: purchases, ledger_market_share
WITH leaders AS (
    SELECT municipality, fiscal_year, supplier, market_share
    FROM purchases JOIN ledger_market_share USING (supplier, fiscal_year, municipality)
    QUALIFY row_number() OVER (
        PARTITION BY municipality, fiscal_year ORDER BY purchases.revenue DESC, supplier
    ) = 1
)
SELECT l.municipality, l.fiscal_year, l.supplier AS leader, l.market_share AS leader_share,
    p.supplier AS previous_leader,
    CASE WHEN p.supplier IS NULL THEN 'Unclear' WHEN p.supplier = l.supplier THEN 'NoChange'
        ELSE 'Changed' END AS leader_change
FROM leaders l
LEFT JOIN leaders p ON p.municipality = l.municipality AND p.fiscal_year = l.fiscal_year - 1
