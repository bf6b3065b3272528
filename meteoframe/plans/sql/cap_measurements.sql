-- uses: read_observations
SELECT sid, date, value AS tmax FROM read_observations WHERE mtype = 'TMAX'
ORDER BY sid NULLS FIRST, date NULLS FIRST, tmax NULLS FIRST LIMIT 100000
