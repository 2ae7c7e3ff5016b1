-- Hours in which a room is timetabled for several classes of one semester.
WITH c AS (SELECT co.id, co.semester, c.c AS x FROM courses co CROSS JOIN UNNEST(co.classes) AS c(c))
SELECT x.room_id, semester, x.dayofwk, CAST(h AS INTEGER) AS hour, COUNT(*) AS classes, COUNT(DISTINCT id) AS courses
FROM c JOIN range(0, 2400) AS t(h) ON h >= x.starttime AND h < x.endtime
WHERE x.room_id IS NOT NULL AND x.dayofwk IS NOT NULL
GROUP BY ALL HAVING COUNT(*) >= 2
