-- uses: pair_measurements
SELECT sid, date, (tmax + tmin) / 20 * 1.8 + 32 AS tave FROM pair_measurements
