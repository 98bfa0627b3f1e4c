-- uses: statistics_cells
WITH numbers AS (
    SELECT *, try_cast(regexp_extract(
        replace(regexp_replace(cell, '[\s\v\x{85}\pZ.]', '', 'g'), ',', '.'),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
    ) AS DOUBLE) AS number
    FROM statistics_cells WHERE subject = 'costs'
)
SELECT mun_code, mun_name, fiscal_year, if(abs(number) < 1e15, number, NULL) AS "cost" FROM numbers
