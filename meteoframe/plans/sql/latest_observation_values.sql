-- The report delivered last per station, date and element, among those with a readable date and value.
SELECT sid, date, mtype, value, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY sid, date, mtype ORDER BY ingest_ts DESC, batch_id DESC, value DESC) AS place
  FROM (SELECT sid,
               CASE WHEN regexp_full_match(obs_date, '[0-9]{8}')
                    THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS date,
               element AS mtype,
               CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                    THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
               ingest_ts, batch_id
        FROM weather_obs) AS typed
  WHERE date IS NOT NULL AND value IS NOT NULL) AS ranked
WHERE place = 1
