-- uses: parse_daily
SELECT year, sum(tmax) AS tmax_sum, count(*) AS day_count, sum(tmax) / count(*) AS tmax_mean
FROM parse_daily GROUP BY year ORDER BY year LIMIT 10
