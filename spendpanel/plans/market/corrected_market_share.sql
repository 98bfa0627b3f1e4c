-- uses: ledger_copies, ledger_market_share
WITH figures AS (
    SELECT *, regexp_extract(revenue, '(?s)\d(.*\d)?') AS figure,
        regexp_replace(figure, '[^0-9,.]', '', 'g') AS marks
    FROM ledger_copies WHERE main_area = 'Bemanning' AND line_no = original_line_no
), sales AS (
    SELECT supplier, fiscal_year, municipality, coalesce(sum(
        if(regexp_matches(revenue, '(^|[^,])-|[(\x{2212}]'), -1, 1) * try_cast(CASE
            WHEN regexp_matches(figure, '\d[eE]\+?\d') THEN figure
            WHEN regexp_matches(marks, ',\d{1,2}$') THEN replace(replace(marks, '.', ''), ',', '.')
            WHEN regexp_matches(marks, '\.\d{1,2}$') THEN replace(marks, ',', '')
            ELSE regexp_replace(marks, '[,.]', '', 'g')
        END AS DECIMAL(17, 2))
    ), 0) AS sold
    FROM figures GROUP BY ALL
), totals AS (
    SELECT *, sum(sold) OVER (PARTITION BY fiscal_year, municipality) AS total FROM sales
), whole AS (
    SELECT *, abs(sold * 100)::HUGEINT * 10000 AS n, nullif(abs(total * 100)::HUGEINT, 0) AS d
    FROM totals
)
SELECT s.supplier, s.fiscal_year, s.municipality, revenue, sold::DOUBLE AS corrected_revenue,
    market_share,
    (sign(sold) * sign(total) * (n // d + (2 * (n % d) + n // d % 2 > d)::INT))::DOUBLE / 10000
        AS corrected_share
FROM ledger_market_share s
JOIN whole w ON s.supplier IS NOT DISTINCT FROM w.supplier
    AND s.fiscal_year IS NOT DISTINCT FROM w.fiscal_year
    AND s.municipality IS NOT DISTINCT FROM w.municipality
