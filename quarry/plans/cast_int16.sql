-- Scaled movie popularity truncated to a whole number.
SELECT id, CAST(trunc(CASE WHEN MAX(popularity) OVER () > MIN(popularity) OVER () THEN
  (popularity - MIN(popularity) OVER ()) / (MAX(popularity) OVER () - MIN(popularity) OVER ()) * 100 END) AS SMALLINT) AS popularity FROM movies
