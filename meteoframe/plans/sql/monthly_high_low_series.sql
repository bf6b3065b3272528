-- uses: parse_daily
SELECT month, 'high' AS series, avg(tmax) AS temps FROM parse_daily GROUP BY month
UNION ALL
SELECT month, 'low' AS series, avg(tmin) AS temps FROM parse_daily GROUP BY month
