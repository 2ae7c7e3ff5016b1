-- Passes as an integer percentage of marked rows per course.
SELECT e.course, COUNT(*) AS marked, COUNT(*) FILTER (WHERE e.mark >= 50) AS passed,
  (COUNT(*) FILTER (WHERE e.mark >= 50) * 100) // COUNT(*) AS pass_pct
FROM (SELECT DISTINCT student, course, mark FROM course_enrolments) e WHERE e.mark >= 0 AND e.course IN (SELECT id FROM courses) GROUP BY e.course
