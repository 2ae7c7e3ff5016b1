-- Share of a program's enrolments in a semester that are in each stream name.
WITH pe AS (SELECT row_number() OVER () AS r, * FROM program_enrolments),
placed AS (SELECT DISTINCT r, program, semester, s.s.name AS stream FROM pe CROSS JOIN UNNEST(pe.streams) AS s(s)),
totals AS (SELECT program, semester, COUNT(*) AS total FROM pe GROUP BY 1, 2)
SELECT p.program, p.semester, p.stream, COUNT(*) AS enrolments, t.total, COUNT(*) / t.total AS share
FROM placed p JOIN totals t ON t.program IS NOT DISTINCT FROM p.program AND t.semester IS NOT DISTINCT FROM p.semester
WHERE p.stream IS NOT NULL GROUP BY p.program, p.semester, p.stream, t.total
