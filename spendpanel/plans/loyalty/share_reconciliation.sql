-- uses: staffing_lines, report_lines
WITH ledger AS (
    SELECT regexp_replace(upper(municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        AS buyer,
        fiscal_year, supplier, coalesce(sum(amount), 0)::DOUBLE AS ledger_revenue
    FROM staffing_lines GROUP BY ALL
), report AS (
    SELECT *, if(isfinite(revenue), revenue, NULL) AS reported_revenue FROM report_lines WHERE kept
)
SELECT coalesce(buyer, r.municipality) AS municipality,
    coalesce(l.fiscal_year, r.fiscal_year) AS fiscal_year,
    coalesce(l.supplier, r.supplier) AS supplier,
    CASE WHEN line_no IS NULL THEN 'ledger' WHEN ledger_revenue IS NULL THEN 'report'
        ELSE 'both' END AS found_in,
    ledger_revenue, reported_revenue, reported_revenue - ledger_revenue AS difference
FROM ledger l
FULL JOIN report r ON buyer IS NOT DISTINCT FROM r.municipality
    AND l.fiscal_year IS NOT DISTINCT FROM r.fiscal_year
    AND l.supplier IS NOT DISTINCT FROM r.supplier
