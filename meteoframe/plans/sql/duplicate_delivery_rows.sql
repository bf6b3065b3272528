-- Observation rows that occur more than once in all their columns.
SELECT *, count(*) AS copies FROM weather_obs GROUP BY ALL HAVING count(*) > 1
