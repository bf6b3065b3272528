-- uses: station_line_status
-- The catalogue for the map: id, coordinates and the untrimmed name of every valid line.
SELECT substring(line, 1, 11) AS sid,
       CAST(trim(substring(line, 13, 8)) AS DOUBLE) AS lat,
       CAST(trim(substring(line, 22, 9)) AS DOUBLE) AS lon,
       substring(line, 42, 30) AS name
FROM station_line_status
WHERE reason IS NULL
