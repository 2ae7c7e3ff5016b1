-- Least-squares line of success impact on vote average per original language.
WITH pts AS (
  SELECT m.original_language AS lang, m.vote_average AS x, (m.revenue - m.budget) / m.budget AS y
  FROM movies m JOIN credits c ON c.id = m.id
  WHERE m.budget <> 0 AND m.revenue IS NOT NULL AND m.original_language IS NOT NULL AND m.vote_average IS NOT NULL)
SELECT lang AS original_language, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept
FROM pts GROUP BY 1
