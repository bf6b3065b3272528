-- uses: daily_mean_fahrenheit, read_station_lines
SELECT d.sid, d.date, d.tave, c.lat, c.lon, c.name
FROM daily_mean_fahrenheit AS d JOIN read_station_lines AS c ON d.sid = c.sid
