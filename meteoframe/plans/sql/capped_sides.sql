-- uses: read_observations
-- Each side capped at its first 100000 rows ordered by sid, date and value, NULLs first.
SELECT * FROM (SELECT sid, date, mtype, value FROM read_observations WHERE mtype = 'TMAX'
               ORDER BY sid NULLS FIRST, date NULLS FIRST, value NULLS FIRST LIMIT 100000)
UNION ALL
SELECT * FROM (SELECT sid, date, mtype, value FROM read_observations WHERE mtype = 'TMIN'
               ORDER BY sid NULLS FIRST, date NULLS FIRST, value NULLS FIRST LIMIT 100000)
