-- Per semester: enrolments, those entered over 90 days after the semester ended, and the latest.
WITH e AS (SELECT DISTINCT student, course, recorded_at FROM course_enrolments),
r AS (SELECT co.semester, e.recorded_at,
             COALESCE(e.recorded_at > CAST(se.ending AS TIMESTAMPTZ) + INTERVAL 90 DAY, false) AS late
      FROM e JOIN courses co ON co.id = e.course LEFT JOIN semesters se ON se.id = co.semester)
SELECT semester, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late,
       MAX(recorded_at) FILTER (WHERE late) AS latest
FROM r GROUP BY semester
