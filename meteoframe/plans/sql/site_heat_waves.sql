-- uses: field_match_days
-- Runs of at least three consecutive dates with a high of 90 or more.
SELECT site, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(tmax) AS max_tmax
FROM (SELECT site, date, tmax, date - CAST(row_number() OVER (PARTITION BY site ORDER BY date) AS INTEGER) AS run
      FROM (SELECT site, make_date(year, 1, 1) + (doy - 1) AS date, max(tmax) AS tmax FROM field_match_days
            WHERE year BETWEEN 1 AND 9999 AND doy BETWEEN 1 AND 366 AND tmax >= 90
              AND year(make_date(year, 1, 1) + (doy - 1)) = year
            GROUP BY ALL) AS hot) AS numbered
GROUP BY site, run
HAVING count(*) >= 3
