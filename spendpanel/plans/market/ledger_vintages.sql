-- uses: staffing_lines
WITH lines AS (
    SELECT *, last_day(received_at::DATE) AS month_end FROM staffing_lines
    WHERE municipality IS NOT NULL AND fiscal_year IS NOT NULL
), known AS (
    SELECT municipality, fiscal_year, as_of, supplier, count(*) AS n,
        coalesce(sum(amount), 0) AS sold
    FROM (SELECT DISTINCT municipality, fiscal_year, month_end AS as_of FROM lines)
    JOIN lines USING (municipality, fiscal_year)
    WHERE month_end <= as_of GROUP BY ALL
), shares AS (
    SELECT *, if(sold > 0, sold::DOUBLE / (
        sum(greatest(sold, 0)) OVER (PARTITION BY municipality, fiscal_year, as_of)
    )::DOUBLE, 0) AS share
    FROM known
), compared AS (
    SELECT *, arg_max(share, as_of) OVER (PARTITION BY municipality, fiscal_year, supplier) AS last
    FROM shares
)
SELECT municipality, fiscal_year, as_of, sum(n)::BIGINT AS n_lines,
    sum(sold)::DOUBLE AS total_revenue, count(*) FILTER (sold > 0) AS n_suppliers,
    sum(least(share, last)) AS overlap
FROM compared GROUP BY ALL
