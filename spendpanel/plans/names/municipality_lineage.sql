-- This lists every pair of connected names, so use it only where the groups are small.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT
        nullif(regexp_replace(upper(municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
            '') AS present,
        nullif(regexp_replace(upper(original_municipality), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$',
            '', 'g'), '')
            AS former
    FROM invoice_ledger
), links(a, b) AS (
    SELECT present, former FROM pairs UNION SELECT former, present FROM pairs
), reach(mun_name, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT mun_name, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT mun_name, min(other) AS area, count(DISTINCT other) AS n_names,
    mun_name IN (SELECT present FROM pairs WHERE present IS NOT NULL) AS is_present
FROM reach
GROUP BY mun_name
