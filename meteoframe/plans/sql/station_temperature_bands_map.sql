-- uses: station_temperature_map, map_extent
SELECT t.sid, t.tave, t.lat, t.lon, t.name,
       CASE WHEN t.tave IS NULL THEN NULL WHEN e.lo = e.hi THEN t.tave
            WHEN t.tave = e.hi AND floor(t.tave / e.step) * e.step = e.hi THEN e.hi - e.step
            ELSE floor(t.tave / e.step) * e.step END AS bin_start,
       CASE WHEN t.tave IS NULL THEN NULL WHEN e.lo = e.hi THEN t.tave
            WHEN t.tave = e.hi AND floor(t.tave / e.step) * e.step = e.hi THEN e.hi
            ELSE floor(t.tave / e.step) * e.step + e.step END AS bin_end
FROM station_temperature_map AS t CROSS JOIN map_extent AS e
