-- Distinct (course, staff, role) elements of the courses' staff lists.
SELECT DISTINCT co.id AS course, st.s.staff AS staff, st.s.role AS role, co.subject, co.semester
FROM courses co CROSS JOIN UNNEST(co.staff) AS st(s)
