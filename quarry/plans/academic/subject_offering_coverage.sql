-- Codes offered in every S1 and S2 of 2003-2012, with their count of distinct main-term offerings.
WITH offered AS (
  SELECT DISTINCT s.code, se.year, se.term
  FROM courses co JOIN subjects s ON s.id = co.subject JOIN semesters se ON se.id = co.semester
  WHERE se.term IN ('S1', 'S2')),
required AS (SELECT DISTINCT year, term FROM semesters WHERE year BETWEEN 2003 AND 2012 AND term IN ('S1', 'S2'))
SELECT o.code, COUNT(*) AS offerings
FROM offered o
WHERE NOT EXISTS (SELECT year, term FROM required EXCEPT SELECT year, term FROM offered x WHERE x.code = o.code)
GROUP BY o.code
