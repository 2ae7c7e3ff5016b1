-- Joined films after a CSV round trip: empty text reads back as NULL.
SELECT m.id, NULLIF(m.title, '') AS title, m.budget, NULLIF(m.genres, '') AS genres,
       NULLIF(m.original_language, '') AS original_language, m.popularity,
       NULLIF(m.production_companies, '') AS production_companies,
       NULLIF(m.production_countries, '') AS production_countries, NULLIF(m.release_date, '') AS release_date,
       m.revenue, m.runtime, NULLIF(m.spoken_languages, '') AS spoken_languages, m.vote_average, m.vote_count,
       NULLIF(c.cast, '') AS cast, NULLIF(c.crew, '') AS crew
FROM movies m JOIN credits c ON c.id = m.id
