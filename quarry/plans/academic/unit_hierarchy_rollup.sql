-- Unit depth, units below, and students in programs of the unit's subtree.
WITH RECURSIVE walk(unit, cur, steps, path) AS (
  SELECT id, id, 0, [id] FROM orgunits
  UNION ALL
  SELECT w.unit, u.parent, w.steps + 1, list_append(w.path, u.parent)
  FROM walk w JOIN orgunits u ON u.id = w.cur
  WHERE u.parent IS NOT NULL AND u.parent IN (SELECT id FROM orgunits) AND NOT list_contains(w.path, u.parent)),
loops AS (
  SELECT DISTINCT w.unit FROM walk w JOIN orgunits u ON u.id = w.cur
  WHERE u.parent IN (SELECT id FROM orgunits) AND list_contains(w.path, u.parent)),
depth AS (SELECT unit, MAX(steps) AS d FROM walk GROUP BY unit),
sub AS (SELECT DISTINCT cur AS anc, unit AS member FROM walk),
st AS (SELECT DISTINCT pr.offeredby AS unit, pe.student FROM program_enrolments pe JOIN programs pr ON pr.id = pe.program),
agg AS (SELECT s.anc, COUNT(DISTINCT st.student) AS students,
               COUNT(DISTINCT CASE WHEN p.stype = 'intl' THEN st.student END) AS intl
        FROM sub s JOIN st ON st.unit = s.member LEFT JOIN people p ON p.id = st.student GROUP BY s.anc)
SELECT o.id AS unit, CASE WHEN o.id IN (SELECT unit FROM loops) THEN NULL ELSE CAST(d.d AS INTEGER) END AS depth,
       (SELECT COUNT(*) FROM sub s WHERE s.anc = o.id AND s.member <> o.id) AS below,
       COALESCE(a.students, 0) AS students, COALESCE(a.intl, 0) AS intl
FROM orgunits o JOIN depth d ON d.unit = o.id LEFT JOIN agg a ON a.anc = o.id
