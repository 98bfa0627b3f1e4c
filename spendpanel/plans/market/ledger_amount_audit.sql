-- uses: ledger_copies
WITH marked AS (
    SELECT *, coalesce(regexp_matches(revenue, '[0-9]'), false) AS has_digit,
        amount > 0 AND regexp_matches(revenue, '[(\x{2212}]') AS sign_lost,
        line_no != original_line_no AS resent
    FROM ledger_copies WHERE main_area = 'Bemanning'
)
SELECT municipality, fiscal_year, count(*) AS n_lines,
    count(*) FILTER (NOT has_digit) AS n_missing,
    count(*) FILTER (has_digit AND amount IS NULL) AS n_unreadable,
    count(*) FILTER (sign_lost) AS n_sign_lost,
    coalesce(sum(amount) FILTER (sign_lost), 0)::DOUBLE AS sign_lost_amount,
    count(*) FILTER (resent) AS n_resent,
    coalesce(sum(amount) FILTER (resent), 0)::DOUBLE AS resent_amount,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM marked
GROUP BY ALL
