-- uses: parse_daily
SELECT site, month, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, count(*) AS days
FROM parse_daily GROUP BY site, month
