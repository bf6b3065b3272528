-- uses: capped_sides, read_station_lines
SELECT m.sid, m.tave, c.lat, c.lon, c.name
FROM (SELECT h.sid, avg((h.value + l.value) / 20 * 1.8 + 32) AS tave
      FROM capped_sides AS h JOIN capped_sides AS l ON h.sid = l.sid AND h.date = l.date
      WHERE h.mtype = 'TMAX' AND l.mtype = 'TMIN' GROUP BY h.sid) AS m
JOIN read_station_lines AS c ON m.sid = c.sid
