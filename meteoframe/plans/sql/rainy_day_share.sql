-- uses: parse_daily
SELECT count(*) FILTER (WHERE precip >= 1.0) AS rainy_days, count(*) AS total_days,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE precip >= 1.0) AS DOUBLE) * 100.0 / count(*) END AS rainy_pct
FROM parse_daily
