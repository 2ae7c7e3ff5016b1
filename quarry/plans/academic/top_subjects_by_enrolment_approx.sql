-- The twenty subject codes with the most distinct enrolments in existing courses.
WITH e AS (SELECT DISTINCT student, course FROM course_enrolments),
c AS (SELECT s.code, COUNT(*) AS n FROM e JOIN courses co ON co.id = e.course JOIN subjects s ON s.id = co.subject GROUP BY s.code)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, code) AS INTEGER) AS rank, code, CAST(n AS DOUBLE) AS est
FROM c ORDER BY n DESC, code LIMIT 20
