-- Distinct international and all students per offering unit and calendar year.
SELECT pr.offeredby AS unit, se.year,
       COUNT(DISTINCT CASE WHEN p.stype = 'intl' THEN pe.student END) AS intl,
       COUNT(DISTINCT pe.student) AS students
FROM program_enrolments pe JOIN semesters se ON se.id = pe.semester
JOIN programs pr ON pr.id = pe.program LEFT JOIN people p ON p.id = pe.student
GROUP BY 1, 2
