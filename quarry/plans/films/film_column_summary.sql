-- Rows, non-null count, min, max and mean of budget, success impact and scaled popularity.
WITH j AS (SELECT m.* FROM movies m JOIN credits c ON c.id = m.id),
f AS (SELECT budget, popularity,
             CASE WHEN budget <> 0 THEN (revenue - budget) / budget END AS impact
      FROM j WHERE budget IS NULL OR budget <> 0),
b AS (SELECT MIN(popularity) AS lo, MAX(popularity) AS hi FROM f),
s AS (SELECT f.*, CASE WHEN b.hi > b.lo THEN ((f.popularity - b.lo) / (b.hi - b.lo)) * 100 END AS pop FROM f, b)
SELECT 'budget' AS measure, COUNT(*) AS rows, COUNT(budget) AS non_null, MIN(budget)::DOUBLE AS min,
       MAX(budget)::DOUBLE AS max, AVG(budget) AS mean FROM s
UNION ALL
SELECT 'success_impact', COUNT(*), COUNT(impact), MIN(impact), MAX(impact), AVG(impact) FROM s
UNION ALL
SELECT 'popularity', COUNT(*), COUNT(pop), MIN(pop), MAX(pop), AVG(pop) FROM s
UNION ALL
SELECT 'joined', (SELECT COUNT(*) FROM j), NULL, NULL, NULL, NULL
