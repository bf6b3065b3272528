-- uses: station_temperature_map, grid_centres
SELECT prediction, count(*) AS station_rows, avg(tave) AS tave FROM (
  SELECT m.rid, m.tave, c.cluster AS prediction,
         row_number() OVER (PARTITION BY m.rid
                            ORDER BY (m.lat - c.lat) * (m.lat - c.lat) + (m.lon - c.lon) * (m.lon - c.lon), c.cluster) AS rn
  FROM (SELECT row_number() OVER () AS rid, tave, lat, lon FROM station_temperature_map) AS m
  CROSS JOIN grid_centres AS c) AS ranked
WHERE rn = 1
GROUP BY prediction
