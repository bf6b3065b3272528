-- uses: latest_observation_values
-- Latest highs and lows beyond the records, highs below lows, and values far from both neighbours in time.
SELECT * FROM (
  SELECT l.sid, l.date, l.mtype, l.value, l.value > 567 OR l.value < -892 AS impossible,
         coalesce(p.crossed, false) AS crossed, coalesce(p.spike, false) AS spike
  FROM latest_observation_values AS l
  LEFT JOIN (
    SELECT a.sid, a.date, a.mtype,
           CASE a.mtype WHEN 'TMAX' THEN a.value < b.value ELSE a.value > b.value END AS crossed,
           (a.value - a.before > 150 AND a.value - a.after > 150) OR (a.before - a.value > 150 AND a.after - a.value > 150) AS spike
    FROM (SELECT *, lag(value) OVER w AS before, lead(value) OVER w AS after FROM latest_observation_values
          WHERE mtype IN ('TMAX', 'TMIN') AND value BETWEEN -892 AND 567 WINDOW w AS (PARTITION BY sid, mtype ORDER BY date)) AS a
    LEFT JOIN latest_observation_values AS b
      ON b.sid = a.sid AND b.date = a.date AND b.mtype IN ('TMAX', 'TMIN') AND b.mtype <> a.mtype AND b.value BETWEEN -892 AND 567
  ) AS p ON p.sid = l.sid AND p.date = l.date AND p.mtype = l.mtype
  WHERE l.mtype IN ('TMAX', 'TMIN')) AS checked
WHERE impossible OR crossed OR spike
