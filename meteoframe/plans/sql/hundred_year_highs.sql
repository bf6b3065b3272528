-- uses: site_days
-- A generalised extreme value distribution fitted to the yearly maxima by L-moments.
SELECT site, years, record_high,
       CASE WHEN lowest = record_high THEN record_high
            ELSE b0 - a * (1 - gamma(1 + k)) / k + a * (1 - pow(-ln(0.99), k)) / k END AS hundred_year_high
FROM (SELECT *, l2 * k / ((1 - pow(2, -k)) * gamma(1 + k)) AS a FROM (
  SELECT *, 7.8590 * c + 2.9554 * c * c AS k FROM (
    SELECT *, 2 / (3 + l3 / l2) - ln(2) / ln(3) AS c FROM (
      SELECT *, 2 * b1 - b0 AS l2, 6 * b2 - 6 * b1 + b0 AS l3 FROM (
        SELECT site, count(*) AS years, max(top) AS record_high, min(top) AS lowest, avg(top) AS b0,
               avg(top * (i - 1) / (n - 1)) AS b1, avg(top * (i - 1) * (i - 2) / ((n - 1) * (n - 2))) AS b2
        FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY top) AS i, count(*) OVER (PARTITION BY site) AS n
              FROM (SELECT site, max(tmax) AS top FROM site_days GROUP BY site, year(date) HAVING count(tmax) >= 330) AS yearly) AS ranked
        WHERE n >= 10 GROUP BY site)))))
