-- uses: station_mean_temperature, read_station_lines
-- Flagship: station means joined to every catalogue row of the station.
SELECT m.sid, m.tave, c.lat, c.lon, c.name
FROM station_mean_temperature AS m JOIN read_station_lines AS c ON m.sid = c.sid
