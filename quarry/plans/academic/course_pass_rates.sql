-- Per course: distinct students, marked and passed rows, pass rate rounded half up.
WITH e AS (SELECT DISTINCT student, course, mark FROM course_enrolments WHERE course IN (SELECT id FROM courses))
SELECT course, COUNT(DISTINCT student) AS enrolled,
       COUNT(*) FILTER (WHERE mark >= 0) AS marked,
       COUNT(*) FILTER (WHERE mark >= 50) AS passed,
       CASE WHEN COUNT(*) FILTER (WHERE mark >= 0) > 0 THEN
         CAST(((200 * COUNT(*) FILTER (WHERE mark >= 50) + COUNT(*) FILTER (WHERE mark >= 0))
               // (2 * COUNT(*) FILTER (WHERE mark >= 0))) * 0.01 AS DECIMAL(4,2)) END AS pass_rate
FROM e GROUP BY course
