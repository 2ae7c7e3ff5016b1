-- Grade counts per subject code with their share of the code's enrolment rows.
WITH e AS (SELECT DISTINCT student, course, grade FROM course_enrolments),
g AS (SELECT s.code, e.grade, COUNT(*) AS awarded
      FROM e JOIN courses co ON co.id = e.course JOIN subjects s ON s.id = co.subject
      GROUP BY s.code, e.grade)
SELECT code, grade, awarded, awarded / SUM(awarded) OVER (PARTITION BY code) AS share FROM g
