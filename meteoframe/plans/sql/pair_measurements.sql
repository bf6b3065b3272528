-- uses: read_observations
-- Every dated high joined with every low of the same station and date.
SELECT h.sid, h.date, h.value AS tmax, l.value AS tmin
FROM read_observations AS h JOIN read_observations AS l ON h.sid = l.sid AND h.date = l.date
WHERE h.mtype = 'TMAX' AND l.mtype = 'TMIN'
