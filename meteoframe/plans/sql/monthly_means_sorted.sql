-- uses: parse_daily
SELECT month, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin FROM parse_daily GROUP BY month ORDER BY month
