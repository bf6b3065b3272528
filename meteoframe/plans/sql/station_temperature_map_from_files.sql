-- uses: load_observation_files, read_station_lines
-- The station map over the current reports of the raw files, with every pair expanded.
SELECT m.sid, m.tave, c.lat, c.lon, c.name
FROM (SELECT h.sid, avg((h.value + l.value) / 20 * 1.8 + 32) AS tave
      FROM load_observation_files AS h JOIN load_observation_files AS l ON h.sid = l.sid AND h.date = l.date
      WHERE h.mtype = 'TMAX' AND l.mtype = 'TMIN' AND h.current AND l.current
      GROUP BY h.sid) AS m
JOIN read_station_lines AS c ON m.sid = c.sid
