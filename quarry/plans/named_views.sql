-- Courses per subject code and name.
SELECT s.code, s.name, COUNT(*) AS courses FROM courses co JOIN subjects s ON s.id = co.subject GROUP BY s.code, s.name
