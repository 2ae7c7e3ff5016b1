-- Names shared by two or more students.
SELECT name, COUNT(*) AS students FROM people WHERE stype IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
