-- uses: parse_daily
SELECT coalesce(sum(tmax) FILTER (WHERE precip >= 1.0), 0.0) AS tmax_sum,
       count(*) FILTER (WHERE precip >= 1.0) AS rainy_days
FROM parse_daily
