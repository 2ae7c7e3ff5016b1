-- Courses among the ten largest, ties kept.
WITH s AS (SELECT e.course, COUNT(DISTINCT e.student) AS students, co.subject, co.semester FROM course_enrolments e JOIN courses co ON co.id = e.course GROUP BY 1, 3, 4)
SELECT course, students, subject, semester FROM (SELECT *, RANK() OVER (ORDER BY students DESC) AS r FROM s) WHERE r <= 10
