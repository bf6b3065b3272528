-- Daily lines without the header marker 'Day ' anywhere.
SELECT source_file, line_no, line FROM daily_text WHERE NOT contains(line, 'Day ')
