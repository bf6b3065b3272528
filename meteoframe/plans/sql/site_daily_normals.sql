-- uses: site_days
-- Highs of all years at most seven days from each day of the year, ranked within that window.
SELECT site, doy, count(*) AS highs, min(tmax) FILTER (place * 100 >= 10 * n) AS p10,
       min(tmax) FILTER (place * 100 >= 50 * n) AS p50, min(tmax) FILTER (place * 100 >= 90 * n) AS p90
FROM (
  SELECT h.site, d.doy, h.tmax, row_number() OVER (PARTITION BY h.site, d.doy ORDER BY h.tmax) AS place,
         count(*) OVER (PARTITION BY h.site, d.doy) AS n
  FROM (SELECT site, tmax, least(dayofyear(date), 365) AS own FROM site_days) AS h
  JOIN (SELECT CAST(unnest(range(1, 366)) AS INTEGER) AS doy) AS d
    ON least(abs(h.own - d.doy), 365 - abs(h.own - d.doy)) <= 7) AS ranked
GROUP BY site, doy
