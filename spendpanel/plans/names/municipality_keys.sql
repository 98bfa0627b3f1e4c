WITH spellings(spelling) AS (
    SELECT municipality FROM invoice_ledger
    UNION ALL SELECT municipality FROM reported_shares
    UNION ALL SELECT municipality FROM population_wide
    UNION ALL SELECT kommunenavn FROM election_2015
    UNION ALL SELECT kommunenavn FROM election_2019
)
SELECT spelling, count(*) AS n_rows, upper(spelling) AS upper_key,
    regexp_replace(upper(spelling), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS panel_key,
    trim(regexp_replace(lower(spelling), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS mun_key
FROM spellings
WHERE spelling IS NOT NULL
GROUP BY spelling
