-- Pass ratio per course rounded half up.
SELECT e.course, COUNT(*) AS marked, COUNT(*) FILTER (WHERE e.mark >= 50) AS passed,
  (COUNT(*) FILTER (WHERE e.mark >= 50) * 100) // COUNT(*) AS pass_pct,
  CAST(((200 * COUNT(*) FILTER (WHERE e.mark >= 50) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(4,2)) AS pass_rate
FROM (SELECT DISTINCT student, course, mark FROM course_enrolments) e WHERE e.mark >= 0 AND e.course IN (SELECT id FROM courses) GROUP BY e.course
