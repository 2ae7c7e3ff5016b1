-- Films with a budget other than 0 per release decade, with mean vote and success impact.
WITH films AS (
  SELECT m.*, year(COALESCE(TRY_STRPTIME(release_date, '%Y-%m-%d'), TRY_STRPTIME(release_date, '%m/%d/%Y'))) AS y
  FROM movies m JOIN credits c ON c.id = m.id WHERE m.budget IS DISTINCT FROM 0)
SELECT CAST(y // 10 * 10 AS INTEGER) AS decade, COUNT(*) AS films, AVG(vote_average) AS mean_vote,
       AVG(CAST(revenue - budget AS DOUBLE) / budget) AS mean_impact
FROM films WHERE y IS NOT NULL GROUP BY 1
