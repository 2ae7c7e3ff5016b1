-- Standing of students with uid prefix 313 in 2011 S1 from their passed courses.
WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments),
counts AS (
  SELECT e.student, COUNT(*) AS n, COUNT(*) FILTER (WHERE e.mark >= 50) AS p
  FROM e JOIN courses co ON co.id = e.course JOIN semesters se ON se.id = co.semester
  WHERE se.year = 2011 AND se.term = 'S1' AND e.mark >= 0
  GROUP BY e.student)
SELECT pe.uid, pe.name,
       CASE WHEN c.n = 1 AND c.p = 0 THEN 'Referral'
            WHEN c.n > 1 AND c.p = 0 THEN 'Probation'
            WHEN (c.p * 100) // c.n > 50 THEN 'Good'
            ELSE 'Referral' END AS academic_standing
FROM counts c JOIN people pe ON pe.id = c.student
WHERE CAST(pe.uid AS VARCHAR) LIKE '313%'
