-- uses: staffing_lines
WITH members AS (
    SELECT regexp_replace(upper(municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        AS buyer,
        fiscal_year,
        coalesce('group ' || nullif(supplier_group, ''), 'firm ' || supplier, 'unknown') AS member,
        sum(amount) AS sold
    FROM staffing_lines
    WHERE municipality IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
), weights AS (
    SELECT *, sold::DOUBLE / (sum(sold) OVER (PARTITION BY buyer, fiscal_year))::DOUBLE AS weight
    FROM members
), shifted AS (
    SELECT buyer, fiscal_year + 1 AS fiscal_year, member, weight AS earlier FROM weights
)
SELECT buyer AS municipality, fiscal_year, count(*) AS n_members,
    sum(least(weight, coalesce(earlier, 0))) AS loyalty
FROM (SELECT * FROM weights SEMI JOIN shifted USING (buyer, fiscal_year))
LEFT JOIN shifted USING (buyer, fiscal_year, member)
GROUP BY ALL
