-- The first ten people by id.
SELECT * FROM people ORDER BY id LIMIT 10
