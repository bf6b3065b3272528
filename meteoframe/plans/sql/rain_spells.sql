-- uses: read_observations
-- Runs of successive dates with at least one millimetre of rain in any report.
SELECT sid, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(value) AS wettest
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY sid ORDER BY date) AS INTEGER) AS run
      FROM (SELECT sid, date, max(value) AS value FROM read_observations
            WHERE mtype = 'PRCP' AND value >= 10 AND value <> 9999 AND date IS NOT NULL GROUP BY ALL) AS daily) AS numbered
GROUP BY sid, run
