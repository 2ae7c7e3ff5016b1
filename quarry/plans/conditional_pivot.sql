-- Enrolment rows per subject and year in S1 and S2 columns.
SELECT co.subject, se.year, NULLIF(COUNT(*) FILTER (WHERE se.term = 'S1'), 0) AS S1, NULLIF(COUNT(*) FILTER (WHERE se.term = 'S2'), 0) AS S2
FROM (SELECT DISTINCT student, course FROM course_enrolments) e JOIN courses co ON co.id = e.course JOIN semesters se ON se.id = co.semester
GROUP BY co.subject, se.year
