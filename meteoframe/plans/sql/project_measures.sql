-- uses: parse_daily
-- Day of year and temperatures of every day as doubles.
SELECT CAST(doy AS DOUBLE) AS doy, tmax, tmin, tave FROM parse_daily
