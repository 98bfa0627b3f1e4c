-- uses: estimation_rows
WITH wanted("variable") AS (
    VALUES ('loyalty_adj'), ('log_num_suppliers'), ('surplus_lag1'), ('hcpi_change')
), observations AS (
    SELECT "variable", x, avg(x) OVER own AS own_mean, row_number() OVER own AS place
    FROM estimation_rows
    UNPIVOT (x FOR "variable" IN (loyalty_adj, log_num_suppliers, surplus_lag1, hcpi_change))
    WINDOW own AS (PARTITION BY "variable", mun_key)
)
SELECT "variable", count(x) AS n_rows, avg(x) AS mean_value, min(x) AS min_value,
    median(x) AS median_value, max(x) AS max_value, stddev_samp(x) AS overall_sd,
    stddev_samp(own_mean) FILTER (place = 1) AS between_sd, stddev_samp(x - own_mean) AS within_sd
FROM wanted LEFT JOIN observations USING ("variable")
GROUP BY "variable"
