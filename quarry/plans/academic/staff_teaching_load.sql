-- Distinct courses, subjects and semesters per staff member with a person row.
WITH pairs AS (SELECT DISTINCT co.id AS course, co.subject, co.semester, st.s.staff AS staff
               FROM courses co CROSS JOIN UNNEST(co.staff) AS st(s))
SELECT pa.staff, p.name, COUNT(DISTINCT pa.course) AS courses, COUNT(DISTINCT pa.subject) AS subjects,
       COUNT(DISTINCT pa.semester) AS semesters
FROM pairs pa JOIN people p ON p.id = pa.staff
GROUP BY pa.staff, p.name
