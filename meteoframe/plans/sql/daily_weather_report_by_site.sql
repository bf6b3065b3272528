-- uses: parse_daily
-- The daily report per site.
SELECT s.site, s.max_tmax, f.year AS first_year, f.doy AS first_doy, l.year AS last_year, l.doy AS last_doy,
       s.total_days, s.rainy_days, s.rainy_pct, s.rainy_tmax_sum, s.rainy_tmax_mean,
       s.tmax_stddev, s.tmin_stddev, s.tave_stddev
FROM (SELECT site, max(tmax) AS max_tmax,
             count(*) AS total_days,
             count(*) FILTER (WHERE precip >= 1.0) AS rainy_days,
             CAST(count(*) FILTER (WHERE precip >= 1.0) AS DOUBLE) * 100.0 / count(*) AS rainy_pct,
             coalesce(sum(tmax) FILTER (WHERE precip >= 1.0), 0.0) AS rainy_tmax_sum,
             avg(tmax) FILTER (WHERE precip >= 1.0) AS rainy_tmax_mean,
             stddev_pop(tmax) AS tmax_stddev, stddev_pop(tmin) AS tmin_stddev, stddev_pop(tave) AS tave_stddev
      FROM parse_daily GROUP BY site) AS s
JOIN (SELECT site, year, doy, row_number() OVER (PARTITION BY site ORDER BY tmax DESC, year, doy, source_file, line_no) AS rn
      FROM parse_daily) AS f ON f.site = s.site AND f.rn = 1
JOIN (SELECT site, year, doy, row_number() OVER (PARTITION BY site ORDER BY tmax DESC, year DESC, doy DESC, source_file DESC, line_no DESC) AS rn
      FROM parse_daily) AS l ON l.site = s.site AND l.rn = 1
