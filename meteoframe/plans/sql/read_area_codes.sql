-- Area codes: strip one trailing carriage return, skip the header, split six tab-separated fields.
SELECT f[1] AS area_type_code, f[2] AS area_code, f[3] AS area_text,
       CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS display_level,
       f[5] AS selectable,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS sort_sequence
FROM (SELECT regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
      FROM area_lines) AS t
WHERE NOT starts_with(text, 'area_type_code') AND len(f) = 6
