-- Records whose date is not a real yyyyMMdd date, or whose non-blank value is not a number.
SELECT sid, obs_date, element, value,
       CASE WHEN NOT coalesce(regexp_full_match(obs_date, '[0-9]{8}')
                              AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL, false) THEN 'date'
            ELSE 'value' END AS reason
FROM weather_obs
WHERE NOT coalesce(regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL, false)
   OR (length(coalesce(trim(value), '')) > 0
       AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
