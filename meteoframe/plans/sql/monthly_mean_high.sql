-- uses: parse_daily
SELECT month, avg(tmax) AS mean_tmax FROM parse_daily GROUP BY month
