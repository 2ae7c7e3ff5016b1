-- Distinct students per semester and stream name, local and international.
WITH placed AS (SELECT DISTINCT pe.student, pe.semester, s.s.name AS stream
                FROM program_enrolments pe CROSS JOIN UNNEST(pe.streams) AS s(s))
SELECT pl.semester, pl.stream, COUNT(*) AS students,
       COUNT(*) FILTER (WHERE p.stype = 'local') AS local, COUNT(*) FILTER (WHERE p.stype = 'intl') AS intl
FROM placed pl LEFT JOIN people p ON p.id = pl.student
GROUP BY 1, 2
