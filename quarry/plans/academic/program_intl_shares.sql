-- Per program: distinct students, international students and their integer percentage.
SELECT pr.id AS program, pr.code, pr.name, COUNT(DISTINCT pe.student) AS students,
       COUNT(DISTINCT CASE WHEN p.stype = 'intl' THEN pe.student END) AS intl,
       CAST((COUNT(DISTINCT CASE WHEN p.stype = 'intl' THEN pe.student END) * 100) // COUNT(DISTINCT pe.student) AS INTEGER) AS intl_pct
FROM program_enrolments pe JOIN programs pr ON pr.id = pe.program LEFT JOIN people p ON p.id = pe.student
GROUP BY pr.id, pr.code, pr.name
