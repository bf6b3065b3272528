-- uses: parse_daily
SELECT d.site, d.year, d.doy, d.tmax
FROM parse_daily AS d JOIN (SELECT site, max(tmax) AS top FROM parse_daily GROUP BY site) AS m
  ON d.site = m.site AND d.tmax = m.top
