-- uses: station_temperature_map
-- The extent of the map's mean temperatures and the round band width for five bands.
SELECT lo, hi,
       (SELECT min(s) FROM (SELECT CASE WHEN e >= 0 THEN m * power(10, e) ELSE m / power(10, -e) END AS s
                            FROM range(CAST(floor(log10((hi - lo) / 5)) AS BIGINT) - 1,
                                       CAST(floor(log10((hi - lo) / 5)) AS BIGINT) + 5) AS r(e),
                                 (VALUES (1.0), (2.0), (5.0)) AS mm(m)) AS c
        WHERE ceil(hi / s) - floor(lo / s) <= 5) AS step
FROM (SELECT min(tave) AS lo, max(tave) AS hi FROM station_temperature_map WHERE tave IS NOT NULL) AS x
