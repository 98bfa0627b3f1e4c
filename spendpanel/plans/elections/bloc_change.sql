-- uses: bloc_seats
SELECT upper(a.kommunenavn) AS municipality, a.majority AS majority_2015,
    b.majority AS majority_2019,
    CASE WHEN a.majority = b.majority THEN 'NoChange'
        WHEN a.majority != 'Other' AND b.majority != 'Other' THEN a.majority || '_to_' || b.majority
        ELSE 'Unclear' END AS change_majority
FROM (SELECT * FROM bloc_seats WHERE election_year = 2015) a
LEFT JOIN (SELECT * FROM bloc_seats WHERE election_year = 2019) b
    ON upper(a.kommunenavn) IS NOT DISTINCT FROM upper(b.kommunenavn)
