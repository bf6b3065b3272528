-- uses: read_station_lines
-- Catalogue rows of stations that are listed with different coordinates.
SELECT sid, lat, lon, name, count(*) AS listings, any_value(positions) AS positions
FROM read_station_lines
JOIN (SELECT sid, count(DISTINCT (lat, lon)) AS positions FROM read_station_lines GROUP BY sid) AS places USING (sid)
WHERE positions > 1
GROUP BY sid, lat, lon, name
