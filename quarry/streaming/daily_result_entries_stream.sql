-- Results entered per UTC day: rows, marked rows and distinct students.
WITH e AS (SELECT DISTINCT student, course, mark, recorded_at FROM course_enrolments)
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS entries, COUNT(mark) AS marked,
       COUNT(DISTINCT student) AS students
FROM e GROUP BY 1
