-- uses: parse_daily
SELECT * FROM parse_daily ORDER BY source_file, line_no LIMIT 5
