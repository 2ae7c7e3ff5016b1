-- Passed courses per student, with students who passed nothing.
SELECT s.id AS student, p.passed FROM
  (SELECT e.student, COUNT(*) AS passed FROM (SELECT DISTINCT student, course, mark FROM course_enrolments) e JOIN courses co ON co.id = e.course WHERE e.mark >= 50 GROUP BY e.student) p
RIGHT JOIN (SELECT id FROM people WHERE stype IS NOT NULL) s ON s.id = p.student
