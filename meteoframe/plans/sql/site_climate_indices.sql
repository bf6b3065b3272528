-- uses: site_days
-- Counts, sums and spells per site and year.
SELECT site, CAST(year(date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (tmin < 32) AS frost_days, count(*) FILTER (tmax < 32) AS ice_days,
       count(*) FILTER (tmax > 77) AS summer_days, count(*) FILTER (tmin > 68) AS tropical_nights,
       count(*) FILTER (precip >= 1) AS rainy_days, max(five) AS max_5day_precip,
       coalesce(max(spell) FILTER (precip < 1), 0) AS longest_dry_spell,
       coalesce(max(spell) FILTER (precip >= 1), 0) AS longest_wet_spell,
       max(date) FILTER (tmin < 32 AND month(date) < 7) AS last_spring_frost,
       min(date) FILTER (tmin < 32 AND month(date) >= 7) AS first_autumn_frost
FROM (
  SELECT *, count(*) OVER (PARTITION BY site, year(date), precip >= 1, run) AS spell FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY site, year(date), precip >= 1 ORDER BY date) AS INTEGER) AS run,
           (SELECT sum(o.precip) FROM site_days AS o
            WHERE o.site = s.site AND year(o.date) = year(s.date) AND o.date BETWEEN s.date - 4 AND s.date) AS five
    FROM site_days AS s) AS numbered) AS runs
GROUP BY site, year(date)
