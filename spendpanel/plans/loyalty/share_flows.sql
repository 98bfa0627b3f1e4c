-- uses: aligned_shares, resolved_shares
WITH markets AS (
    SELECT municipality, fiscal_year FROM resolved_shares
    INTERSECT SELECT municipality, fiscal_year + 1 FROM resolved_shares
), moves AS (
    SELECT municipality, fiscal_year, supplier, share_t - share_tm1 AS change
    FROM aligned_shares JOIN markets USING (municipality, fiscal_year)
    WHERE supplier IS NOT NULL AND abs(share_t - share_tm1) > 1e-9
), volumes AS (
    SELECT municipality, fiscal_year,
        greatest(sum(greatest(change, 0)), sum(greatest(-change, 0))) AS volume
    FROM moves GROUP BY ALL
)
SELECT l.supplier AS from_supplier, g.supplier AS to_supplier,
    sum(-l.change * g.change / volume) AS flow, count(*) AS n_markets
FROM moves l JOIN moves g USING (municipality, fiscal_year)
JOIN volumes USING (municipality, fiscal_year)
WHERE l.change < 0 AND g.change > 0
GROUP BY ALL
