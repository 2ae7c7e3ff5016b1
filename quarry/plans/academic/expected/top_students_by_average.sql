WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments),
avgs AS (
  SELECT e.student, CAST(((200 * SUM(e.mark) + COUNT(*)) div (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS avg_mark
  FROM e JOIN courses co ON co.id = e.course JOIN semesters se ON se.id = co.semester
  WHERE se.year = 2011 AND se.term = 'S1' AND e.mark >= 0
  GROUP BY e.student HAVING COUNT(*) >= 3)
SELECT p.uid, p.name, a.avg_mark FROM avgs a JOIN people p ON p.id = a.student
WHERE a.avg_mark >= (SELECT MIN(avg_mark) FROM (SELECT avg_mark FROM avgs ORDER BY avg_mark DESC LIMIT 10))
