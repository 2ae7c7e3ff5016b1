-- Students with 3+ marks in 2011 S1 whose rounded average is among the ten best, ties kept.
WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments),
avgs AS (
  SELECT e.student,
         CAST(((200 * SUM(e.mark) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS avg_mark
  FROM e JOIN courses co ON co.id = e.course
  JOIN semesters se ON se.id = co.semester
  WHERE se.year = 2011 AND se.term = 'S1' AND e.mark >= 0
  GROUP BY e.student HAVING COUNT(*) >= 3),
ranked AS (SELECT student, avg_mark, RANK() OVER (ORDER BY avg_mark DESC) AS r FROM avgs)
SELECT p.uid, p.name, r.avg_mark
FROM ranked r JOIN people p ON p.id = r.student
WHERE r.r <= 10
