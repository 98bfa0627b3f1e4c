-- uses: analysis_sample, bloc_change
WITH labels AS (
    SELECT municipality, if(count(*) > 1, 'Ambiguous', any_value(change_majority)) AS kind
    FROM bloc_change GROUP BY municipality
)
SELECT coalesce(kind, 'Unmatched') AS change_majority, fiscal_year, count(*) AS n_municipalities,
    avg(loyalty_adj) AS mean_loyalty, stddev_samp(loyalty_adj) AS sd_loyalty,
    sum(total_revenue) FILTER (inhabitants > 0) / sum(inhabitants) FILTER (inhabitants > 0)
        AS revenue_per_capita
FROM analysis_sample LEFT JOIN labels USING (municipality)
GROUP BY ALL
