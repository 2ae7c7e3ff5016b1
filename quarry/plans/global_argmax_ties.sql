-- Courses with the most students.
WITH s AS (SELECT e.course, COUNT(DISTINCT e.student) AS students, co.subject, co.semester FROM course_enrolments e JOIN courses co ON co.id = e.course GROUP BY 1, 3, 4)
SELECT * FROM s WHERE students = (SELECT MAX(students) FROM s)
