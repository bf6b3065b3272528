-- uses: drop_header_lines
-- Header-free daily lines with their ten typed fields and whether the line parses.
SELECT source_file, line_no, line,
       len(f) >= 10
       AND coalesce(regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL, false)
       AND coalesce(regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL, false)
       AND coalesce(regexp_full_match(trim(f[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[3]) AS INTEGER) IS NOT NULL, false)
       AND coalesce(regexp_full_match(trim(f[5]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[5]) AS INTEGER) IS NOT NULL, false)
       AND coalesce(regexp_full_match(trim(f[6]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)
       AND coalesce(regexp_full_match(trim(f[7]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)
       AND coalesce(regexp_full_match(trim(f[8]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)
       AND coalesce(regexp_full_match(trim(f[9]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)
       AND coalesce(regexp_full_match(trim(f[10]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) AS valid,
       TRY_CAST(trim(f[1]) AS INTEGER) AS day,
       TRY_CAST(trim(f[2]) AS INTEGER) AS doy,
       TRY_CAST(trim(f[3]) AS INTEGER) AS month,
       f[4] AS site,
       TRY_CAST(trim(f[5]) AS INTEGER) AS year,
       TRY_CAST(trim(f[6]) AS DOUBLE) AS precip,
       TRY_CAST(trim(f[7]) AS DOUBLE) AS snow,
       TRY_CAST(trim(f[8]) AS DOUBLE) AS tave,
       TRY_CAST(trim(f[9]) AS DOUBLE) AS tmax,
       TRY_CAST(trim(f[10]) AS DOUBLE) AS tmin
FROM (SELECT source_file, line_no, line, string_split(line, ',') AS f FROM drop_header_lines) AS split_lines
