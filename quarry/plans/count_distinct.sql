-- Distinct students per semester.
SELECT co.semester, COUNT(DISTINCT e.student) AS students FROM course_enrolments e JOIN courses co ON co.id = e.course GROUP BY co.semester
