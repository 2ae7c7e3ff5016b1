-- Root subject and steps along replacement links; null when a chain loops.
WITH RECURSIVE walk(subject, cur, steps, path) AS (
  SELECT id, id, 0, [id] FROM subjects
  UNION ALL
  SELECT w.subject, s.replaces, w.steps + 1, list_append(w.path, s.replaces)
  FROM walk w JOIN subjects s ON s.id = w.cur
  WHERE s.replaces IS NOT NULL AND s.replaces IN (SELECT id FROM subjects) AND NOT list_contains(w.path, s.replaces)),
loops AS (
  SELECT DISTINCT w.subject FROM walk w JOIN subjects s ON s.id = w.cur
  WHERE s.replaces IN (SELECT id FROM subjects) AND list_contains(w.path, s.replaces)),
last AS (SELECT subject, arg_max(cur, steps) AS root, MAX(steps) AS steps FROM walk GROUP BY subject)
SELECT s.id AS subject, s.code,
       CASE WHEN l.subject IS NULL THEN la.root END AS root,
       CASE WHEN l.subject IS NULL THEN r.code END AS root_code,
       CASE WHEN l.subject IS NULL THEN CAST(la.steps AS INTEGER) END AS steps
FROM subjects s JOIN last la ON la.subject = s.id LEFT JOIN subjects r ON r.id = la.root
LEFT JOIN loops l ON l.subject = s.id
