-- uses: station_line_status, read_station_lines, latest_observation_values
-- The latest values without those that mean missing, at stations that the catalogue lists at one position only.
SELECT l.sid, l.date, l.mtype, l.value, p.lat, p.lon
FROM latest_observation_values AS l
JOIN (SELECT sid, min(lat) AS lat, min(lon) AS lon FROM read_station_lines
      GROUP BY sid HAVING min(lat) = max(lat) AND min(lon) = max(lon)) AS p USING (sid)
WHERE l.value NOT IN (9999, -9999)
