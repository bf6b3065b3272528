-- uses: daily_mean_fahrenheit
-- The final stored table: per station, the mean midpoint and the number of pairs.
SELECT sid, avg(tave) AS tave, count(*) AS pairs FROM daily_mean_fahrenheit GROUP BY sid
