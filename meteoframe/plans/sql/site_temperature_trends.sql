-- uses: parse_daily
-- Ten times the slope of the days' anomalies against the year, where a month was seen in two years.
SELECT site, count(*) AS days, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN bool_or(spans) THEN round(10 * regr_slope(tave - usual, year), 6) END AS trend
FROM (SELECT *, avg(tave) OVER (PARTITION BY site, month) AS usual,
             min(year) OVER (PARTITION BY site, month) < max(year) OVER (PARTITION BY site, month) AS spans
      FROM parse_daily) AS anomalies
GROUP BY site
