-- Joined films reduced to the prepared columns, in source order.
SELECT m.id, m.title, m.budget, m.genres, m.original_language, m.popularity, m.production_companies,
       m.production_countries, m.release_date, m.revenue, m.runtime, m.spoken_languages, m.vote_average,
       m.vote_count, c.cast, c.crew
FROM movies m JOIN credits c ON c.id = m.id
