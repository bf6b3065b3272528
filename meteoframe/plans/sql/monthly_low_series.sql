-- uses: parse_daily
SELECT month, avg(tmin) AS temps FROM parse_daily GROUP BY month
