-- uses: resolved_shares
WITH dated AS (SELECT * FROM resolved_shares WHERE fiscal_year IS NOT NULL)
SELECT coalesce(t.municipality, p.municipality) AS municipality,
    coalesce(t.fiscal_year, p.fiscal_year + 1) AS fiscal_year,
    coalesce(t.supplier, p.supplier) AS supplier,
    coalesce(t.share, 0) AS share_t, coalesce(p.share, 0) AS share_tm1
FROM dated t
FULL JOIN dated p ON t.municipality IS NOT DISTINCT FROM p.municipality
    AND t.supplier IS NOT DISTINCT FROM p.supplier AND t.fiscal_year = p.fiscal_year + 1
