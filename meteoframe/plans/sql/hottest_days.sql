-- uses: parse_daily
SELECT site, year, doy, tmax FROM parse_daily WHERE tmax = (SELECT max(tmax) FROM parse_daily)
