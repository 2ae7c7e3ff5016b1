-- Films per original language.
SELECT original_language, COUNT(*) AS count FROM movies WHERE original_language IS NOT NULL GROUP BY 1
