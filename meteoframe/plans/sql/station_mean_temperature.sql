-- uses: daily_mean_fahrenheit
SELECT sid, avg(tave) AS tave FROM daily_mean_fahrenheit GROUP BY sid
