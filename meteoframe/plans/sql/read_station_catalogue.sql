-- uses: station_line_status
-- The catalogue for clustering, with the elevation kept as untrimmed text.
SELECT substring(line, 1, 11) AS id,
       CAST(trim(substring(line, 13, 8)) AS DOUBLE) AS lat,
       CAST(trim(substring(line, 22, 9)) AS DOUBLE) AS lon,
       substring(line, 32, 6) AS elev,
       substring(line, 42, 30) AS name
FROM station_line_status
WHERE reason IS NULL
