-- uses: station_temperature_map
-- Stops: 0 blue (0,0,255), 50 green (0,255,0), 100 red (255,0,0); clamped; rounded as floor(x + 0.5).
SELECT sid, tave, lat, lon, name,
       CAST(floor(CASE WHEN tave <= 0 THEN 0 WHEN tave <= 50 THEN 0 WHEN tave <= 100 THEN (tave - 50) * 255.0 / 50 ELSE 255 END + 0.5) AS INTEGER) AS red,
       CAST(floor(CASE WHEN tave <= 0 THEN 0 WHEN tave <= 50 THEN tave * 255.0 / 50 WHEN tave <= 100 THEN 255 - (tave - 50) * 255.0 / 50 ELSE 0 END + 0.5) AS INTEGER) AS green,
       CAST(floor(CASE WHEN tave <= 0 THEN 255 WHEN tave <= 50 THEN 255 - tave * 255.0 / 50 WHEN tave <= 100 THEN 0 ELSE 0 END + 0.5) AS INTEGER) AS blue
FROM station_temperature_map
