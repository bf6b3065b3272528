-- uses: daily_mean_fahrenheit
SELECT sid, CAST(month(date) AS INTEGER) AS month, avg(tave) AS tave FROM daily_mean_fahrenheit GROUP BY sid, month(date)
