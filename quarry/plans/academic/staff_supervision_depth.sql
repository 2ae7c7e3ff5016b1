-- Top of each staff member's supervision chain, its distance, and direct and indirect reports.
WITH RECURSIVE staff AS (SELECT id, supervisor FROM people WHERE employed IS NOT NULL),
walk(member, cur, steps, path) AS (
  SELECT id, id, 0, [id] FROM staff
  UNION ALL
  SELECT w.member, s.supervisor, w.steps + 1, list_append(w.path, s.supervisor)
  FROM walk w JOIN staff s ON s.id = w.cur
  WHERE s.supervisor IN (SELECT id FROM staff) AND NOT list_contains(w.path, s.supervisor)),
loops AS (
  SELECT DISTINCT w.member FROM walk w JOIN staff s ON s.id = w.cur
  WHERE s.supervisor IN (SELECT id FROM staff) AND list_contains(w.path, s.supervisor)),
last AS (SELECT member, arg_max(cur, steps) AS top, MAX(steps) AS steps FROM walk GROUP BY member)
SELECT s.id AS staff, CASE WHEN l.member IS NULL THEN la.top END AS top,
       CASE WHEN l.member IS NULL THEN CAST(la.steps AS INTEGER) END AS depth,
       (SELECT COUNT(DISTINCT w.member) FROM walk w WHERE w.cur = s.id AND w.member <> s.id) AS reports
FROM staff s JOIN last la ON la.member = s.id LEFT JOIN loops l ON l.member = s.id
