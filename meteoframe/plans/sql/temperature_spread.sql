-- uses: parse_daily
SELECT stddev_pop(tmax) AS tmax_stddev, stddev_pop(tmin) AS tmin_stddev, stddev_pop(tave) AS tave_stddev FROM parse_daily
