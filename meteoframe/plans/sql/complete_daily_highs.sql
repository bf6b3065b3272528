-- uses: located_latest
-- Every station and date of its period; gaps get the mean of the five nearest highs of that date.
SELECT d.sid, d.date, coalesce(h.value, n.tmax) AS tmax, h.value IS NULL AS filled,
       CAST(CASE WHEN h.value IS NULL THEN coalesce(n.neighbours, 0) ELSE 0 END AS INTEGER) AS neighbours,
       CASE WHEN h.value IS NULL THEN n.farthest_km END AS farthest_km
FROM (SELECT sid, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM located_latest WHERE mtype = 'TMAX' GROUP BY sid) AS d
LEFT JOIN (SELECT * FROM located_latest WHERE mtype = 'TMAX') AS h ON h.sid = d.sid AND h.date = d.date
LEFT JOIN (
  SELECT sid, date, avg(value) AS tmax, count(*) AS neighbours, max(km) AS farthest_km FROM (
    SELECT *, row_number() OVER (PARTITION BY sid, date ORDER BY km, other_sid) AS place FROM (
      SELECT s.sid, o.date, o.sid AS other_sid, o.value,
             2 * 6371 * asin(least(1, sqrt(pow(sin(radians(o.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - s.lon) / 2), 2)))) AS km
      FROM (SELECT DISTINCT sid, lat, lon FROM located_latest WHERE mtype = 'TMAX') AS s
      JOIN located_latest AS o ON o.mtype = 'TMAX' AND o.sid <> s.sid) AS apart) AS ranked
  WHERE place <= 5 GROUP BY sid, date) AS n ON n.sid = d.sid AND n.date = d.date
