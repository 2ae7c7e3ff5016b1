-- Share of each grade among graded rows.
SELECT grade, COUNT(*) AS count, ((2000 * COUNT(*) + SUM(COUNT(*)) OVER ()) // (2 * SUM(COUNT(*)) OVER ())) / 10.0 AS pct
FROM course_enrolments WHERE grade IS NOT NULL GROUP BY grade
