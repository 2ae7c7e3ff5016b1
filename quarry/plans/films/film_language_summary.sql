-- Prepared films, mean vote and mean success impact per original language.
SELECT m.original_language, COUNT(*) AS films, AVG(m.vote_average) AS mean_vote,
       AVG(CASE WHEN m.budget <> 0 THEN (m.revenue - m.budget) / m.budget END) AS mean_impact
FROM movies m JOIN credits c ON c.id = m.id
WHERE (m.budget IS NULL OR m.budget <> 0) AND m.original_language IS NOT NULL
GROUP BY 1
