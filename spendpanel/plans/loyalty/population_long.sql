SELECT regexp_replace(upper(municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    AS municipality,
    header[2:]::INT AS fiscal_year, max(cell) AS inhabitants
FROM population_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^x\d{4}$')))
GROUP BY 1, 2
