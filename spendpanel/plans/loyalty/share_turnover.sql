-- uses: aligned_shares
SELECT municipality, fiscal_year, sum(abs(share_t - share_tm1)) / 2 AS tvd,
    greatest(1 - sum(abs(share_t - share_tm1)) / 2, 0) AS loyalty
FROM aligned_shares
GROUP BY ALL
