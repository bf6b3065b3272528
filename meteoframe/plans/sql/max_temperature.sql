-- uses: parse_daily
SELECT max(tmax) AS max_tmax FROM parse_daily
