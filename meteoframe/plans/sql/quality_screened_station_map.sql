-- uses: read_station_lines
-- The station map over the observations without a quality flag, with every pair expanded.
SELECT m.sid, m.tave, c.lat, c.lon, c.name
FROM (SELECT h.sid, avg((h.value + l.value) / 20 * 1.8 + 32) AS tave
      FROM (SELECT sid, obs_date, try_cast(trim(value) AS DOUBLE) AS value FROM weather_obs
            WHERE element = 'TMAX' AND trim(coalesce(qflag, '')) = '') AS h
      JOIN (SELECT sid, obs_date, try_cast(trim(value) AS DOUBLE) AS value FROM weather_obs
            WHERE element = 'TMIN' AND trim(coalesce(qflag, '')) = '') AS l USING (sid, obs_date)
      WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
      GROUP BY h.sid) AS m
JOIN read_station_lines AS c ON m.sid = c.sid
