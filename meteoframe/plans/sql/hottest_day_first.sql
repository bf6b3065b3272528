-- uses: parse_daily
SELECT * FROM parse_daily WHERE tmax = (SELECT max(tmax) FROM parse_daily)
ORDER BY year, doy, source_file, line_no LIMIT 1
