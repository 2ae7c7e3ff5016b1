-- Movies with their relative gain first.
SELECT CASE WHEN budget <> 0 THEN (revenue - budget) / budget END AS success_impact, id, title, budget, revenue FROM movies
