-- uses: read_observations
-- Period, days and longest gap per station and element.
SELECT sid, mtype, min(date) AS first_date, max(date) AS last_date, count(*) AS days, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT sid, mtype, date, date - lag(date) OVER (PARTITION BY sid, mtype ORDER BY date) - 1 AS gap
      FROM (SELECT DISTINCT sid, mtype, date FROM read_observations WHERE date IS NOT NULL AND value IS NOT NULL) AS dates) AS gaps
GROUP BY sid, mtype
