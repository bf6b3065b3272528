-- uses: read_station_catalogue
-- Stand-in centres: mean position per occupied 30-degree cell, numbered in cell order from 0.
SELECT CAST(row_number() OVER (ORDER BY cell_lat, cell_lon) - 1 AS INTEGER) AS cluster, lat, lon
FROM (SELECT floor(lat / 30) AS cell_lat, floor(lon / 30) AS cell_lon, avg(lat) AS lat, avg(lon) AS lon
      FROM read_station_catalogue GROUP BY 1, 2) AS cells
