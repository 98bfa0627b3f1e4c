-- Reported lines under their cleaned municipality, each with the first line of its key.
WITH cleaned AS (
    SELECT * REPLACE (
        regexp_replace(upper(municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            AS municipality
    )
    FROM reported_shares
)
SELECT *, line_no = first_value(line_no) OVER w AS kept, first_value(revenue) OVER w AS kept_revenue
FROM cleaned
WINDOW w AS (PARTITION BY municipality, fiscal_year, supplier ORDER BY line_no)
