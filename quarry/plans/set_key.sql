-- Movies with the film key first.
SELECT id, title, budget FROM movies
