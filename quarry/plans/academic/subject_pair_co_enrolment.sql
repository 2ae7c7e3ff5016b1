-- Code pairs taken together in one semester by at least 20 students.
WITH b AS (SELECT DISTINCT e.student, co.semester, s.code
           FROM course_enrolments e JOIN courses co ON co.id = e.course JOIN subjects s ON s.id = co.subject)
SELECT x.code AS code_a, y.code AS code_b, COUNT(*) AS together
FROM b x JOIN b y ON x.student = y.student AND x.semester = y.semester AND x.code < y.code
GROUP BY 1, 2 HAVING COUNT(*) >= 20
