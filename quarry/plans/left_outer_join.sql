-- Every course with its pass count, NULL when nobody passed.
SELECT co.id AS course, co.subject, co.semester, p.passes FROM courses co LEFT JOIN
  (SELECT course, COUNT(*) AS passes FROM (SELECT DISTINCT student, course, mark FROM course_enrolments) WHERE mark >= 50 AND course IN (SELECT id FROM courses) GROUP BY course) p ON p.course = co.id
