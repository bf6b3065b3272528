-- uses: read_station_catalogue, grid_centres
-- Nearest stand-in centre per catalogue row by Euclidean distance; ties go to the smaller number.
SELECT id, lat, lon, prediction FROM (
  SELECT p.rid, p.id, p.lat, p.lon, c.cluster AS prediction,
         row_number() OVER (PARTITION BY p.rid
                            ORDER BY (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon), c.cluster) AS rn
  FROM (SELECT row_number() OVER () AS rid, id, lat, lon FROM read_station_catalogue) AS p
  CROSS JOIN grid_centres AS c) AS ranked
WHERE rn = 1
