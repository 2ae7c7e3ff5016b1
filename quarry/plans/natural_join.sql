-- Movies joined to credits on the film key.
SELECT m.id, m.title, c.crew FROM movies m JOIN credits c ON c.id = m.id
