-- Movies without a zero budget.
SELECT id, title, budget FROM movies WHERE budget IS NULL OR budget <> 0
