-- uses: read_station_catalogue
SELECT id, lat, lon, elev, name, [lat, lon] AS location FROM read_station_catalogue
