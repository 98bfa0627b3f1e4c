-- uses: report_lines
WITH texts AS (
    SELECT *, '(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\s\v]*$' AS number
    FROM report_lines WHERE kept
), found AS (
    SELECT *, coalesce(
        try_cast(regexp_extract(market_share, number, 1) AS DOUBLE),
        if(isfinite(total_revenue) AND total_revenue > 0 AND NOT isnan(revenue),
            revenue / total_revenue, NULL),
        try_cast(regexp_extract(share_pct, number, 1) AS DOUBLE) / 100
    ) AS raw
    FROM texts
)
SELECT municipality, fiscal_year, supplier, line_no,
    if(raw IS NULL, NULL, least(greatest(raw, 0), 1)) AS "share"
FROM found
