-- uses: drop_header_lines
-- Daily lines where no whole comma-separated field, stripped of blanks, is '.'.
SELECT source_file, line_no, line FROM drop_header_lines
WHERE NOT list_contains(list_transform(string_split(line, ','), lambda x: trim(x)), '.')
