-- The cells of both wide statistics tables as text, for the rows whose label has a code.
WITH wide AS (
    SELECT 'costs' AS subject, * FROM health_costs_wide
    UNION ALL BY NAME SELECT 'results' AS subject, * FROM operating_results_wide
), cells AS (
    SELECT subject, header[2:]::INT AS fiscal_year, cell, regexp_extract(
        regexp_replace(municipality, '(?s)[\s\v\x{85}\pZ]*\(.*\)', ''),
        '(?s)^[\s\v\x{85}\pZ]*(\d{4})[\s\v\x{85}\pZ]*(.*?)[\s\v\x{85}\pZ]*$', ['code', 'name']
    ) AS parts
    FROM wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^x\d{4}$')))
)
SELECT subject, parts.code AS mun_code, parts.name AS mun_name, fiscal_year, cell
FROM cells
WHERE parts.code != ''
