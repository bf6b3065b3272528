-- uses: daily_line_fields
-- Lines that count as days in a file and in its second delivery.
SELECT o.source_file, r.source_file AS resent_file, o.line, o.n AS original_rows, r.n AS resent_rows, least(o.n, r.n) AS counted_twice
FROM (SELECT source_file, line, count(*) AS n FROM daily_line_fields WHERE NOT contains(line, '.') AND valid GROUP BY ALL) AS o
JOIN (SELECT source_file, line, count(*) AS n FROM daily_line_fields WHERE NOT contains(line, '.') AND valid GROUP BY ALL) AS r
  ON o.line = r.line AND ends_with(r.source_file, '_resent.txt')
 AND o.source_file = regexp_replace(r.source_file, '_resent[.]txt$', '.txt')
