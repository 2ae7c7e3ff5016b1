-- Stored average mark of each program enrolment beside the credit-weighted average of results so far.
WITH results AS (SELECT e.student, s.starting, e.mark, su.uoc FROM (SELECT DISTINCT * FROM course_enrolments) e
                 JOIN courses c ON c.id = e.course JOIN subjects su ON su.id = c.subject AND su.uoc > 0
                 JOIN semesters s ON s.id = c.semester WHERE e.mark >= 0),
pe AS (SELECT row_number() OVER () AS r, p.*, s.starting FROM program_enrolments p LEFT JOIN semesters s ON s.id = p.semester)
SELECT pe.id, pe.student, pe.semester, pe.wam AS stored_wam, COUNT(x.mark) AS results,
       CAST(SUM(x.mark * x.uoc) AS DOUBLE) / SUM(x.uoc) AS wam
FROM pe LEFT JOIN results x ON x.student = pe.student AND x.starting <= pe.starting
GROUP BY pe.r, pe.id, pe.student, pe.semester, pe.wam
