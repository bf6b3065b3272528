-- The readable lines of the raw files, compared with the deliveries before and after them.
SELECT source_file, line_no, sid, date, mtype, value, obs_time,
       CASE WHEN min(delivery) OVER (PARTITION BY line) < delivery THEN 'duplicate'
            WHEN min(delivery) OVER (PARTITION BY sid, date, mtype, obs_time) < delivery THEN 'correction'
            ELSE 'new' END AS status,
       max(delivery) OVER (PARTITION BY sid, date, mtype, obs_time) = delivery AS current
FROM (SELECT source_file, line_no, line, coalesce(f[1], '') AS sid,
             CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS date,
             coalesce(f[3], '') AS mtype,
             CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS value,
             coalesce(f[8], '') AS obs_time,
             strftime(delivered_ts, '%Y-%m-%d %H:%M:%S.%f') || ' ' || source_file AS delivery
      FROM (SELECT *, string_split(line, ',') AS f FROM obs_files) AS split_lines) AS typed
WHERE date IS NOT NULL AND value IS NOT NULL
