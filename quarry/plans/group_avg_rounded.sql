-- Mean mark per subject rounded half up.
SELECT co.subject, COUNT(*) AS marks, CAST(((200 * SUM(e.mark) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS avg_mark
FROM (SELECT DISTINCT student, course, mark FROM course_enrolments) e JOIN courses co ON co.id = e.course WHERE e.mark >= 0 GROUP BY co.subject
