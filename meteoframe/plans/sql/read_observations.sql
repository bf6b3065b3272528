-- Observations under the declared schema: strict yyyyMMdd dates and decimal values, else NULL.
SELECT sid,
       CASE WHEN regexp_full_match(obs_date, '[0-9]{8}')
            THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS date,
       element AS mtype,
       CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trim(value) AS DOUBLE) END AS value
FROM weather_obs
