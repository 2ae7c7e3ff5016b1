-- Movie popularity scaled to 0-100.
SELECT id, popularity, CASE WHEN MAX(popularity) OVER () > MIN(popularity) OVER () THEN
  (popularity - MIN(popularity) OVER ()) / (MAX(popularity) OVER () - MIN(popularity) OVER ()) * 100 END AS scaled_popularity FROM movies
