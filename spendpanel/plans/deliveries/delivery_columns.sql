WITH files AS (
    SELECT source || '/' || file_id AS file,
        regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM (
        SELECT 'ledger' AS source, * FROM ledger_files
        UNION ALL SELECT 'cost', * FROM cost_files
        UNION ALL SELECT 'election', * FROM election_files
    )
), split AS (
    SELECT file, file_line, separator, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || separator, pattern, 1)
    ] AS fields
    FROM (SELECT file, unnest(lines) AS line, generate_subscripts(lines, 1) AS file_line FROM files),
        (VALUES (',', '("(?:[^"]|"")*"|[^",]*),'), (';', '("(?:[^"]|"")*"|[^";]*);'))
            AS dialects (separator, pattern)
    WHERE line != '' AND regexp_full_match(line || separator, '(?:' || pattern || ')*')
), readings AS (
    SELECT file, separator, [trim(field, E' \t') FOR field IN fields] AS header, CASE
        WHEN separator = ';' THEN if(
            list_has_all(header, ['Kommunenavn', 'Partikode', 'Antall mandater']), 'election', NULL)
        WHEN 'Municipality' IN header AND list_bool_or(
            [regexp_full_match(field, '[ \t]*X?[0-9]{4}[ \t]*') FOR field IN fields]) THEN 'cost'
        WHEN len(header) = 23 THEN 'ledger'
    END AS kind
    FROM split WHERE file_line = 1
), layouts AS (
    SELECT file, separator, kind, if(kind = 'ledger', (
        SELECT list(column_name)
        FROM (DESCRIBE SELECT * EXCLUDE (line_no, received_at) FROM invoice_ledger)
    ), header) AS names
    FROM readings WHERE kind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file ORDER BY kind != 'election') = 1
), meant AS (
    SELECT *, CASE
        WHEN kind = 'ledger' OR kind = 'cost' AND column_name = 'Municipality' OR kind = 'election'
            AND column_name IN ('Kommunenavn', 'Partikode', 'Stemmer', 'Andel', 'Antall mandater')
            THEN column_name
        WHEN kind = 'cost' AND regexp_full_match(column_name, 'X?[0-9]{4}') THEN column_name[-4:]
    END AS meaning
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM layouts)
), treated AS (
    SELECT *, len(names) AS width, CASE
        WHEN meaning IS NULL THEN 'ignored'
        WHEN place = min(place) OVER (PARTITION BY file, meaning) THEN 'loaded'
        ELSE 'shadowed'
    END AS treatment
    FROM meant
)
SELECT kind, column_name, treatment, count(DISTINCT file) AS n_files,
    min(place)::INTEGER AS first_place, max(place)::INTEGER AS last_place, count(fields) AS n_cells,
    count(*) FILTER (
        trim(fields[place], if(kind = 'election', E' \t', '')) NOT IN ('', 'NA')) AS n_filled,
    any_value(n_of_kind) - n_files AS n_files_without
FROM treated
JOIN (SELECT kind, count(*) AS n_of_kind FROM layouts GROUP BY kind) USING (kind)
LEFT JOIN (SELECT *, len(fields) AS width FROM split WHERE file_line > 1)
    USING (file, separator, width)
GROUP BY kind, column_name, treatment
