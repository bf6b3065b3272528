-- uses: timed_temperatures
-- Every temperature at observation time with the high that was delivered last before it.
SELECT t.sid, t.date, t.value AS tobs, t.ingest_ts, h.date AS known_date, h.value AS known_tmax
FROM (SELECT * FROM timed_temperatures WHERE mtype = 'TOBS') AS t
ASOF LEFT JOIN (SELECT * FROM timed_temperatures WHERE mtype = 'TMAX'
                QUALIFY row_number() OVER (PARTITION BY sid, ingest_ts ORDER BY date DESC, value DESC) = 1) AS h
  ON t.sid = h.sid AND t.ingest_ts > h.ingest_ts
