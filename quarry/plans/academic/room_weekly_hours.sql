-- Weekly classes and hours per room and semester.
SELECT c.c.room_id AS room_id, co.semester, MIN(c.c.room_uid) AS room_uid, MIN(c.c.room_type) AS room_type,
       COUNT(*) AS classes, SUM(c.c.endtime - c.c.starttime) AS hours
FROM courses co CROSS JOIN UNNEST(co.classes) AS c(c)
WHERE c.c.room_id IS NOT NULL AND c.c.starttime IS NOT NULL AND c.c.endtime IS NOT NULL
GROUP BY 1, 2
