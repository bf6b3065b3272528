-- uses: read_observations
SELECT h.sid AS high_sid, h.date AS high_date, h.value AS tmax, l.sid AS low_sid, l.date AS low_date, l.value AS tmin
FROM read_observations AS h JOIN read_observations AS l ON h.sid = l.sid AND h.date = l.date
WHERE h.mtype = 'TMAX' AND l.mtype = 'TMIN'
