-- uses: parse_daily
-- 127 one-degree buckets from -20 to 107; the last bucket also takes 107.
SELECT CAST(b.i - 20 AS DOUBLE) AS bucket_start, CAST(b.i - 19 AS DOUBLE) AS bucket_end,
       count(d.tmax) AS day_count
FROM range(0, 127) AS b(i)
LEFT JOIN parse_daily AS d
  ON d.tmax >= -20 AND d.tmax <= 107 AND NOT isnan(d.tmax)
 AND (CASE WHEN d.tmax = 107 THEN 126 ELSE CAST(floor(d.tmax + 20) AS BIGINT) END) = b.i
GROUP BY b.i
