-- Distinct students per semester and stype from course and program enrolments.
WITH enrolled AS (
  SELECT e.student, co.semester FROM course_enrolments e JOIN courses co ON co.id = e.course
  UNION
  SELECT student, semester FROM program_enrolments)
SELECT en.semester, p.stype, COUNT(DISTINCT en.student) AS students
FROM enrolled en LEFT JOIN people p ON p.id = en.student
GROUP BY 1, 2
