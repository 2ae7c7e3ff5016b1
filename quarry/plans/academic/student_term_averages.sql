-- Per student and semester: marks, rounded average mark, passes.
WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments)
SELECT e.student, co.semester, COUNT(*) AS marks,
       CAST(((200 * SUM(e.mark) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS avg_mark,
       COUNT(*) FILTER (WHERE e.mark >= 50) AS passed
FROM e JOIN courses co ON co.id = e.course
WHERE e.mark >= 0
GROUP BY e.student, co.semester
