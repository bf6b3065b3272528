-- uses: station_monthly_mean_temperature, read_station_lines
-- Mean of five-degree cells per month, weighted by the cosine of their middle latitude.
SELECT month, sum(cell_tave * weight) / sum(weight) AS tave, count(*) AS cells, CAST(sum(stations) AS BIGINT) AS station_rows
FROM (SELECT month, avg(tave) AS cell_tave, count(*) AS stations, cos(radians(least(floor(lat / 5), 17) * 5 + 2.5)) AS weight
      FROM station_monthly_mean_temperature JOIN read_station_lines USING (sid)
      WHERE tave IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
      GROUP BY month, least(floor(lat / 5), 17), floor((CASE WHEN lon = 180 THEN -180 ELSE lon END) / 5)) AS cells
GROUP BY month
