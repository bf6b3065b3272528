-- uses: read_observations
SELECT sid, sum(h) AS high_rows, sum(l) AS low_rows, sum(h * l) AS pairs,
       count(*) FILTER (WHERE h > 0 AND l > 0) AS paired_days
FROM (SELECT sid, date, count(*) FILTER (WHERE mtype = 'TMAX') AS h, count(*) FILTER (WHERE mtype = 'TMIN') AS l
      FROM read_observations WHERE date IS NOT NULL AND mtype IN ('TMAX', 'TMIN') GROUP BY sid, date) AS per_day
GROUP BY sid
