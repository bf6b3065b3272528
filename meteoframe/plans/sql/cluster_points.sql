-- uses: assign_clusters
-- Stops: 0 blue (0,0,255), 1000 red (255,0,0), 2000 green (0,255,0); clamped; rounded as floor(x + 0.5).
SELECT lon, lat, prediction,
       CAST(floor(CASE WHEN prediction <= 0 THEN 0 WHEN prediction <= 1000 THEN prediction * 255.0 / 1000
                       WHEN prediction <= 2000 THEN 255 - (prediction - 1000) * 255.0 / 1000 ELSE 0 END + 0.5) AS INTEGER) AS red,
       CAST(floor(CASE WHEN prediction <= 0 THEN 0 WHEN prediction <= 1000 THEN 0
                       WHEN prediction <= 2000 THEN (prediction - 1000) * 255.0 / 1000 ELSE 255 END + 0.5) AS INTEGER) AS green,
       CAST(floor(CASE WHEN prediction <= 0 THEN 255 WHEN prediction <= 1000 THEN 255 - prediction * 255.0 / 1000
                       WHEN prediction <= 2000 THEN 0 ELSE 0 END + 0.5) AS INTEGER) AS blue
FROM assign_clusters
