-- Prepared-film scatter points labelled by original language.
SELECT m.id, m.original_language, m.vote_average,
       CASE WHEN m.budget <> 0 THEN (m.revenue - m.budget) / m.budget END AS success_impact
FROM movies m JOIN credits c ON c.id = m.id
WHERE (m.budget IS NULL OR m.budget <> 0) AND m.original_language IS NOT NULL
