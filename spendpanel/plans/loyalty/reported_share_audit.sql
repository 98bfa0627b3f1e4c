-- uses: report_lines, resolved_shares
SELECT l.municipality, l.fiscal_year, count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (NOT kept) AS n_dropped,
    count(*) FILTER (coalesce(revenue, 'NaN') != coalesce(kept_revenue, 'NaN')) AS n_conflicting,
    count(*) FILTER (kept AND r.share IS NULL) AS n_no_share,
    count(DISTINCT total_revenue) FILTER (kept AND isfinite(total_revenue)) AS n_totals,
    coalesce(sum(r.share), 0) AS share_sum
FROM report_lines l LEFT JOIN resolved_shares r USING (line_no)
GROUP BY ALL
