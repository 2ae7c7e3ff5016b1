-- The program in force comes from ranking all earlier program enrolments of each student and semester.
WITH enrolled AS (SELECT DISTINCT * FROM course_enrolments),
term AS (
  SELECT DISTINCT e.student, s.id AS semester, s.starting
  FROM enrolled e JOIN courses c ON c.id = e.course JOIN semesters s ON s.id = c.semester
),
in_force AS (
  SELECT t.student, t.semester, pe.id, pe.program
  FROM term t JOIN program_enrolments pe ON pe.student = t.student JOIN semesters s ON s.id = pe.semester AND s.starting <= t.starting
  QUALIFY row_number() OVER (PARTITION BY t.student, t.semester ORDER BY s.starting DESC, pe.id DESC) = 1
)
SELECT e.student, e.course, e.mark, e.grade, c.semester, s.year, s.term, c.subject, j.code, j.uoc, j.offeredby AS unit, p.stype,
       f.id AS program_enrolment, f.program
FROM enrolled e LEFT JOIN courses c ON c.id = e.course LEFT JOIN semesters s ON s.id = c.semester
LEFT JOIN subjects j ON j.id = c.subject LEFT JOIN people p ON p.id = e.student
LEFT JOIN in_force f ON f.student = e.student AND f.semester = c.semester
