-- uses: parse_daily
-- Each day's high in one of at most five round bands of width {1, 2, 5} x 10^n.
SELECT d.source_file, d.line_no, d.tmax,
       CASE WHEN e.lo = e.hi THEN d.tmax
            WHEN d.tmax = e.hi AND floor(d.tmax / e.step) * e.step = e.hi THEN e.hi - e.step
            ELSE floor(d.tmax / e.step) * e.step END AS bin_start,
       CASE WHEN e.lo = e.hi THEN d.tmax
            WHEN d.tmax = e.hi AND floor(d.tmax / e.step) * e.step = e.hi THEN e.hi
            ELSE floor(d.tmax / e.step) * e.step + e.step END AS bin_end
FROM parse_daily AS d CROSS JOIN (
  SELECT lo, hi,
         (SELECT min(s) FROM (SELECT CASE WHEN e >= 0 THEN m * power(10, e) ELSE m / power(10, -e) END AS s
                              FROM range(CAST(floor(log10((hi - lo) / 5)) AS BIGINT) - 1,
                                         CAST(floor(log10((hi - lo) / 5)) AS BIGINT) + 5) AS r(e),
                                   (VALUES (1.0), (2.0), (5.0)) AS mm(m)) AS c
          WHERE ceil(hi / s) - floor(lo / s) <= 5) AS step
  FROM (SELECT min(tmax) AS lo, max(tmax) AS hi FROM parse_daily) AS x) AS e
