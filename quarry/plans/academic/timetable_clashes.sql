-- Courses meet hour by hour first, and through their students after that.
WITH class AS (SELECT id, semester, unnest(classes) AS c FROM courses),
slot AS (SELECT DISTINCT id, semester, c.dayofwk AS day, unnest(range(c.starttime, c.endtime)) AS hour FROM class WHERE c.dayofwk IS NOT NULL),
clash AS (
  SELECT a.id AS course_a, b.id AS course_b, a.semester, count(*) AS hours
  FROM slot a JOIN slot b ON a.semester = b.semester AND a.day = b.day AND a.hour = b.hour AND a.id < b.id GROUP BY ALL
),
taken AS (SELECT DISTINCT student, course FROM course_enrolments)
SELECT course_a, course_b, semester, hours, count(*) AS students
FROM clash JOIN taken x ON x.course = course_a JOIN taken y ON y.course = course_b AND y.student = x.student GROUP BY ALL
