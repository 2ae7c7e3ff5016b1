-- Summary of the marks.
SELECT 'mark' AS column_name, COUNT(*) AS rows, COUNT(mark) AS non_null, MIN(mark)::DOUBLE AS min, MAX(mark)::DOUBLE AS max, AVG(mark) AS mean FROM course_enrolments
