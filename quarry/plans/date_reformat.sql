-- Release dates printed day first.
SELECT id, release_date, strftime(COALESCE(try_strptime(release_date, '%Y-%m-%d'), try_strptime(release_date, '%m/%d/%Y')), '%d/%m/%Y') AS printed FROM movies
