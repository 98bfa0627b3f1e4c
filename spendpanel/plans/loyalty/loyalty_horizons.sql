-- uses: loyalty_panel, resolved_shares
WITH spans AS (
    SELECT municipality, b.fiscal_year AS base_year, t.fiscal_year
    FROM loyalty_panel b JOIN loyalty_panel t USING (municipality)
    WHERE b.active AND t.active AND b.fiscal_year < t.fiscal_year
), gaps AS (
    SELECT municipality, base_year, s.fiscal_year, supplier,
        abs(sum(coalesce(r.share, 0) * if(r.fiscal_year = base_year, -1, 1))) AS gap
    FROM spans s JOIN resolved_shares r USING (municipality)
    WHERE r.fiscal_year IN (base_year, s.fiscal_year)
    GROUP BY ALL
)
SELECT municipality, base_year, fiscal_year, fiscal_year - base_year AS horizon,
    sum(gap) / 2 AS tvd, greatest(1 - sum(gap) / 2, 0) AS loyalty
FROM gaps
GROUP BY ALL
