-- uses: read_observations
SELECT sid, date, value AS tmax FROM read_observations WHERE mtype = 'TMAX'
