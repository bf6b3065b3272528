-- uses: drop_header_lines
-- Daily lines without any '.' character.
SELECT source_file, line_no, line FROM drop_header_lines WHERE NOT contains(line, '.')
