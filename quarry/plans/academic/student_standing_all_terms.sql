-- Standing per student and semester by the pass-count rule.
WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments),
c AS (SELECT e.student, co.semester, COUNT(*) AS all_marks, COUNT(*) FILTER (WHERE e.mark >= 50) AS passes
      FROM e JOIN courses co ON co.id = e.course WHERE e.mark >= 0 GROUP BY 1, 2)
SELECT student, semester, all_marks, passes,
       CASE WHEN all_marks = 1 AND passes = 0 THEN 2 WHEN all_marks > 1 AND passes = 0 THEN 3
            WHEN (passes * 100) // all_marks > 50 THEN 1 ELSE 2 END AS standing
FROM c
