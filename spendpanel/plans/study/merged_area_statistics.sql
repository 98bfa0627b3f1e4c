-- uses: municipality_lineage, cost_features, operating_result_cells, operating_result_features
WITH people AS (
    SELECT municipality AS name, year_column[2:]::INT AS fiscal_year, is_former, inhabitants
    FROM (
        UNPIVOT (
            SELECT *, true AS is_former FROM former_population_wide
            UNION ALL BY NAME SELECT *, false AS is_former FROM population_wide
        ) ON COLUMNS('^x\d{4}$') INTO NAME year_column VALUE inhabitants
    )
), results AS (
    SELECT mun_name, fiscal_year, true AS has_row,
        if(count(counted_value) > 0, max(total_value)::DECIMAL(24, 2), NULL) AS result
    FROM operating_result_cells JOIN operating_result_features USING (mun_name, fiscal_year)
    GROUP BY ALL
), names AS (
    SELECT mun_name AS name, fiscal_year, total_cost, has_row, result
    FROM cost_features FULL JOIN results USING (mun_name, fiscal_year)
), keys AS (
    SELECT name, trim(regexp_replace(lower(name), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS key
    FROM (
        SELECT name FROM people UNION SELECT name FROM names
        UNION SELECT mun_name FROM municipality_lineage
    )
), weights AS (
    SELECT key, fiscal_year, arg_max(inhabitants, (is_former, inhabitants)) AS weight
    FROM people JOIN keys USING (name) GROUP BY ALL
), areas AS (
    SELECT key, min(area) AS first_area FROM municipality_lineage JOIN keys ON name = mun_name
    GROUP BY key
), members AS (
    SELECT *, coalesce(first_area, upper(key)) AS area,
        if(bool_and(total_cost IS NULL OR coalesce(weight, 0) > 0) OVER own, weight, 1) AS by_cost,
        if(bool_and(result IS NULL OR coalesce(weight, 0) > 0) OVER own, weight, 1) AS by_result
    FROM names JOIN keys USING (name)
    LEFT JOIN weights USING (key, fiscal_year) LEFT JOIN areas USING (key)
    WINDOW own AS (PARTITION BY coalesce(first_area, upper(key)), fiscal_year)
), means AS (
    SELECT area, fiscal_year,
        sum(total_cost * by_cost) / sum(by_cost) FILTER (total_cost IS NOT NULL) AS cost,
        if(bool_or(has_row), coalesce(
            sum(result * by_result)::DOUBLE / sum(by_result) FILTER (result IS NOT NULL), 0
        ), NULL) AS operating_result
    FROM members GROUP BY ALL
)
SELECT *, if(lag(cost) OVER years > 0, abs(cost / lag(cost) OVER years - 1), NULL) AS hcpi_change,
    (lag(operating_result) OVER years > 0)::INT AS surplus_lag1
FROM means WINDOW years AS (PARTITION BY area ORDER BY fiscal_year)
