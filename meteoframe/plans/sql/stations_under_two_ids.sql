-- uses: latest_observation_values
-- Pairs of stations whose highs are equal on at least 90 percent of 30 or more common dates.
SELECT a.sid, b.sid AS other_sid, count(*) AS shared_dates, count(*) FILTER (a.value = b.value) AS equal_dates
FROM (SELECT * FROM latest_observation_values WHERE mtype = 'TMAX' AND value NOT IN (9999, -9999)) AS a
JOIN (SELECT * FROM latest_observation_values WHERE mtype = 'TMAX' AND value NOT IN (9999, -9999)) AS b
  ON a.date = b.date AND a.sid < b.sid
GROUP BY a.sid, b.sid
HAVING count(*) >= 30 AND 10 * count(*) FILTER (a.value = b.value) >= 9 * count(*)
