-- uses: daily_line_fields
-- The days when only whole '.' fields mark missing values.
SELECT source_file, line_no, day, doy, month, site, year, precip, snow, tave, tmax, tmin FROM daily_line_fields
WHERE NOT list_contains(list_transform(string_split(line, ','), lambda x: trim(x)), '.') AND valid
