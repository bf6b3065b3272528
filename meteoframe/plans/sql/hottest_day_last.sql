-- uses: parse_daily
SELECT * FROM parse_daily WHERE tmax = (SELECT max(tmax) FROM parse_daily)
ORDER BY year DESC, doy DESC, source_file DESC, line_no DESC LIMIT 1
