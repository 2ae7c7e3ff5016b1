-- Each student's ordered course record as JSON.
WITH e AS (SELECT DISTINCT student, course, mark, grade FROM course_enrolments),
r AS (SELECT e.student, e.course, e.mark, e.grade, s.code, se.name AS semester, se.starting
      FROM e JOIN courses co ON co.id = e.course
      LEFT JOIN subjects s ON s.id = co.subject LEFT JOIN semesters se ON se.id = co.semester)
SELECT student, COUNT(*) AS courses,
       CAST(to_json(list({'semester': semester, 'code': code, 'mark': mark, 'grade': grade}
                         ORDER BY starting NULLS FIRST, code NULLS FIRST, course)) AS VARCHAR) AS entries
FROM r GROUP BY student
