-- uses: daily_line_fields
-- The days: valid lines without any '.' character.
SELECT source_file, line_no, day, doy, month, site, year, precip, snow, tave, tmax, tmin FROM daily_line_fields WHERE NOT contains(line, '.') AND valid
