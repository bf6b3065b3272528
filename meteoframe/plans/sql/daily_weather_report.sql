-- uses: parse_daily
-- Whole-table daily statistics in one row.
SELECT s.max_tmax, f.site AS first_site, f.year AS first_year, f.doy AS first_doy,
       l.site AS last_site, l.year AS last_year, l.doy AS last_doy,
       s.total_days, s.rainy_days, s.rainy_pct, s.rainy_tmax_sum, s.rainy_tmax_mean,
       s.tmax_stddev, s.tmin_stddev, s.tave_stddev
FROM (SELECT max(tmax) AS max_tmax,
             count(*) AS total_days,
             count(*) FILTER (WHERE precip >= 1.0) AS rainy_days,
             CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE precip >= 1.0) AS DOUBLE) * 100.0 / count(*) END AS rainy_pct,
             coalesce(sum(tmax) FILTER (WHERE precip >= 1.0), 0.0) AS rainy_tmax_sum,
             avg(tmax) FILTER (WHERE precip >= 1.0) AS rainy_tmax_mean,
             stddev_pop(tmax) AS tmax_stddev, stddev_pop(tmin) AS tmin_stddev, stddev_pop(tave) AS tave_stddev
      FROM parse_daily) AS s
LEFT JOIN (SELECT site, year, doy FROM parse_daily WHERE tmax = (SELECT max(tmax) FROM parse_daily)
           ORDER BY year, doy, source_file, line_no LIMIT 1) AS f ON true
LEFT JOIN (SELECT site, year, doy FROM parse_daily WHERE tmax = (SELECT max(tmax) FROM parse_daily)
           ORDER BY year DESC, doy DESC, source_file DESC, line_no DESC LIMIT 1) AS l ON true
