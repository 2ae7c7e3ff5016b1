-- One row per class element of every course.
SELECT co.id AS course, c.c.class_id, co.semester, co.subject, c.c.room_id, c.c.room_uid, c.c.room_longname,
       c.c.room_type, c.c.ctype, c.c.dayofwk, c.c.starttime, c.c.endtime
FROM courses co CROSS JOIN UNNEST(co.classes) AS c(c)
