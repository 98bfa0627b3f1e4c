WITH results AS (
    SELECT 2015 AS election_year, * FROM election_2015 UNION ALL SELECT 2019, * FROM election_2019
), seats AS (
    SELECT election_year, trim(kommunenavn, E' \t') AS council,
        sum(if(party IN ('A', 'SV', 'RØDT', 'MDG', 'SP'), antall_mandater, 0)) AS l,
        sum(if(party IN ('H', 'FrP', 'V', 'KrF'), antall_mandater, 0)) AS r,
        sum(antall_mandater) AS total
    FROM (SELECT *, trim(partikode, E' \t') AS party FROM results)
    WHERE antall_mandater > 0 GROUP BY ALL
)
SELECT election_year, council AS kommunenavn, l::BIGINT AS left_seats, r::BIGINT AS right_seats,
    (total - l - r)::BIGINT AS other_seats,
    CASE sign(l - r) WHEN 1 THEN 'Left' WHEN -1 THEN 'Right' ELSE 'Other' END AS majority
FROM seats
