-- Students of each starting year who were enrolled in courses so many years later.
WITH active AS (SELECT DISTINCT e.student, s.year FROM course_enrolments e JOIN courses c ON c.id = e.course
                JOIN semesters s ON s.id = c.semester WHERE s.year IS NOT NULL AND e.student IS NOT NULL),
started AS (SELECT student, MIN(year) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM started GROUP BY 1)
SELECT cohort, year - cohort AS years_after, COUNT(*) AS students, cohort_size, COUNT(*) / cohort_size AS retention
FROM active JOIN started USING (student) JOIN sizes USING (cohort) GROUP BY cohort, year, cohort_size
