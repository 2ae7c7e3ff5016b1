-- Least-squares line of a mark on the student's mean mark in earlier-starting semesters.
WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments),
m AS (SELECT e.student, e.mark, se.starting FROM e JOIN courses co ON co.id = e.course
      JOIN semesters se ON se.id = co.semester WHERE e.mark >= 0),
pts AS (SELECT a.mark AS y, (SELECT AVG(b.mark) FROM m b WHERE b.student = a.student AND b.starting < a.starting) AS x FROM m a)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept
FROM pts WHERE x IS NOT NULL
