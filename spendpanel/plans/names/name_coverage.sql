-- uses: statistics_cells
WITH spellings(source, spelling) AS (
    SELECT 'population', municipality FROM population_wide
    UNION SELECT 'shares', municipality FROM reported_shares
    UNION SELECT subject, mun_name FROM statistics_cells
    UNION SELECT '2015', kommunenavn FROM election_2015
    UNION SELECT '2019', kommunenavn FROM election_2019
)
SELECT trim(regexp_replace(lower(spelling), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS mun_key,
    bool_or(source = 'population') AS in_population, bool_or(source = 'shares') AS in_shares,
    bool_or(source = 'costs') AS in_costs, bool_or(source = 'results') AS in_results,
    bool_or(source = '2015') AS in_election_2015, bool_or(source = '2019') AS in_election_2019
FROM spellings
WHERE spelling IS NOT NULL
GROUP BY ALL
