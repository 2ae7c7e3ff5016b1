-- Students who lack no required subject of an "and" group, or have one of an "or" group.
WITH listed AS (
  SELECT id, name, glogic, unnest(members) AS subject FROM object_groups WHERE gtype = 'subject' AND gdefby = 'enumerated'
),
member AS (SELECT DISTINCT id, name, glogic, subject FROM listed WHERE subject IS NOT NULL),
passed AS (
  SELECT DISTINCT e.student, c.subject FROM course_enrolments e JOIN courses c ON c.id = e.course WHERE e.mark >= 50
),
complete AS (
  SELECT DISTINCT m.id, p.student FROM member m JOIN passed p USING (subject)
  WHERE m.glogic = 'or' OR m.glogic = 'and' AND NOT EXISTS (
    SELECT subject FROM member r WHERE r.id = m.id AND r.subject NOT IN (SELECT q.subject FROM passed q WHERE q.student = p.student AND q.subject IS NOT NULL))
)
SELECT m.id, any_value(m.name) AS name, any_value(m.glogic) AS glogic, false AS negated, count(*) AS subjects,
       CASE WHEN any_value(m.glogic) IN ('and', 'or') THEN (SELECT count(c.student) FROM complete c WHERE c.id = m.id) END AS students
FROM member m GROUP BY m.id
