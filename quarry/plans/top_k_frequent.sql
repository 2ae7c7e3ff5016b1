-- The ten most frequent given names.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, given) AS INTEGER) AS rank, given, COUNT(*) AS count FROM people
WHERE given IS NOT NULL GROUP BY given ORDER BY COUNT(*) DESC, given LIMIT 10
