-- uses: read_observations
SELECT sid, date, mtype, value FROM read_observations WHERE mtype = 'TMAX'
