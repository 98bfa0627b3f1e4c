-- uses: statistics_cells
WITH cleaned AS (
    SELECT *, regexp_replace(
        replace(replace(replace(cell, chr(8722), '-'), '.', ''), ',', '.'), '[^0-9.-]', '', 'g'
    ) AS plain
    FROM statistics_cells WHERE subject = 'results'
), numbers AS (
    SELECT *, try_cast(regexp_extract(
        if(cell LIKE '(%)' AND plain NOT LIKE '-%', '-' || plain, plain), '^-?(\d+\.?\d*|\.\d+)$'
    ) AS DOUBLE) AS number
    FROM cleaned
)
SELECT mun_code, mun_name, fiscal_year, if(abs(number) < 1e15, number, NULL) AS "value",
    CASE WHEN number = 0 THEN 1 WHEN abs(number) < 1e15 THEN number END AS counted_value
FROM numbers
