-- uses: model_frame
SELECT mun_key, fiscal_year, count(*) AS n_rows, count(DISTINCT mun_name) AS n_names
FROM model_frame
GROUP BY ALL
HAVING count(*) > 1
