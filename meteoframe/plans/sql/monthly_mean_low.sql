-- uses: parse_daily
SELECT month, avg(tmin) AS mean_tmin FROM parse_daily GROUP BY month
