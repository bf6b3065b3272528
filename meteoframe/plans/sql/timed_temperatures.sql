-- Readable highs and temperatures at observation time, with their delivery time.
SELECT * FROM (
  SELECT sid, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS date, element AS mtype,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
         ingest_ts
  FROM weather_obs WHERE element IN ('TMAX', 'TOBS')) AS typed
WHERE date IS NOT NULL AND value NOT IN (9999, -9999)
