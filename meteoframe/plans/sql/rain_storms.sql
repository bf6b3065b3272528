-- uses: located_latest
-- Reports of heavy rain with all reports that they reach by links of at most 100 km and one day.
SELECT min(m.date) AS start_date, min(m.sid) FILTER (m.date = m.first_date) AS first_sid, max(m.date) AS end_date,
       count(DISTINCT m.sid) AS stations, count(*) AS reports, max(m.value) AS wettest
FROM (
  SELECT *, min(date) OVER (PARTITION BY storm) AS first_date FROM (
    WITH RECURSIVE rain AS (
      SELECT row_number() OVER (ORDER BY date, sid) AS id, * FROM located_latest WHERE mtype = 'PRCP' AND value >= 100
    ), links AS (
      SELECT a.id AS a, b.id AS b FROM rain AS a JOIN rain AS b ON abs(a.date - b.date) <= 1
        AND 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100
    ), reached AS (
      SELECT a, b FROM links
      UNION
      SELECT r.a, l.b FROM reached AS r JOIN links AS l ON l.a = r.b
    )
    SELECT rain.*, storms.storm FROM rain JOIN (SELECT b, min(a) AS storm FROM reached GROUP BY b) AS storms ON storms.b = rain.id
  ) AS marked) AS m
GROUP BY m.storm
