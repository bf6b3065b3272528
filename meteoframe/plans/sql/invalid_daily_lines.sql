-- uses: daily_line_fields
-- Lines kept by the missing-marker filter that do not parse.
SELECT source_file, line_no, line FROM daily_line_fields WHERE NOT contains(line, '.') AND NOT valid
