-- Ledger lines with their amounts as exact decimals.
WITH cleaned AS (
    SELECT *, trim(regexp_replace(
        regexp_replace(revenue, '[\s\v\x{85}\pZ\x{200B}]', ' ', 'g'), '[^0-9,. -]', '', 'g'
    )) AS kept
    FROM invoice_ledger
), marked AS (
    SELECT * EXCLUDE (kept), trim(CASE
        WHEN regexp_matches(kept, ',\d{1,2}$') THEN replace(replace(kept, '.', ''), ',', '.')
        WHEN regexp_matches(kept, '\.\d{1,2}$') THEN replace(kept, ',', '')
        ELSE regexp_replace(kept, '[ ,.]', '', 'g')
    END) AS plain
    FROM cleaned
)
SELECT * EXCLUDE (plain),
    if(regexp_full_match(plain, '-?(\d+\.?\d*|\.\d+)'), try_cast(plain AS DECIMAL(17, 2)), NULL)
        AS amount
FROM marked
