-- uses: field_match_days
-- One row per site and date with its largest tmax and precip and smallest tmin.
SELECT site, make_date(year, 1, 1) + (doy - 1) AS date, max(tmax) AS tmax, min(tmin) AS tmin, max(precip) AS precip
FROM field_match_days
WHERE year BETWEEN 1 AND 9999 AND doy BETWEEN 1 AND 366 AND year(make_date(year, 1, 1) + (doy - 1)) = year
GROUP BY ALL
