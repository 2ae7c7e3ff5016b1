-- Rows read, kept and quarantined per table after exact repeats collapse.
SELECT 'people' AS table_name, (SELECT COUNT(*) FROM people) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("given" IS NULL
      OR "sortname" IS NULL
      OR "name" IS NULL
      OR "email" IS NULL
      OR NOT COALESCE(email LIKE '%@%', TRUE)
      OR NOT COALESCE(gender IN ('m', 'f'), TRUE)
      OR NOT COALESCE(stype IN ('local', 'intl'), TRUE)
      OR (d.supervisor IS NOT NULL AND d.supervisor NOT IN (SELECT id FROM people WHERE employed IS NOT NULL AND id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM people) d)
UNION ALL
SELECT 'orgunits' AS table_name, (SELECT COUNT(*) FROM orgunits) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("utype" IS NULL
      OR "name" IS NULL
      OR NOT COALESCE(email LIKE '%@%', TRUE)
      OR NOT COALESCE(starts_with(website, 'http://'), TRUE)
      OR (d.parent IS NOT NULL AND d.parent NOT IN (SELECT id FROM orgunits WHERE id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM orgunits) d)
UNION ALL
SELECT 'semesters' AS table_name, (SELECT COUNT(*) FROM semesters) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("uid" IS NULL
      OR "term" IS NULL
      OR "name" IS NULL
      OR "longname" IS NULL
      OR "starting" IS NULL
      OR "ending" IS NULL
      OR NOT COALESCE(year > 1945, TRUE)
      OR NOT COALESCE(term IN ('S1', 'S2', 'X1', 'X2'), TRUE)) AS bad FROM (SELECT DISTINCT * FROM semesters) d)
UNION ALL
SELECT 'programs' AS table_name, (SELECT COUNT(*) FROM programs) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("code" IS NULL
      OR "name" IS NULL
      OR NOT COALESCE(career IN ('UG', 'PG', 'HY', 'RS', 'NA'), TRUE)
      OR NOT COALESCE(uoc >= 0, TRUE)
      OR (d.offeredby IS NOT NULL AND d.offeredby NOT IN (SELECT id FROM orgunits WHERE id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM programs) d)
UNION ALL
SELECT 'subjects' AS table_name, (SELECT COUNT(*) FROM subjects) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("code" IS NULL
      OR "name" IS NULL
      OR NOT COALESCE(career IN ('UG', 'PG', 'HY', 'RS', 'NA'), TRUE)
      OR NOT COALESCE(uoc >= 0, TRUE)
      OR (d.offeredby IS NOT NULL AND d.offeredby NOT IN (SELECT id FROM orgunits WHERE id IS NOT NULL))
      OR (d.replaces IS NOT NULL AND d.replaces NOT IN (SELECT id FROM subjects WHERE id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM subjects) d)
UNION ALL
SELECT 'courses' AS table_name, (SELECT COUNT(*) FROM courses) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("subject" IS NULL
      OR "semester" IS NULL
      OR NOT COALESCE(starts_with(homepage, 'http://'), TRUE)
      OR EXISTS (SELECT 1 FROM UNNEST(d.classes) AS u(c) WHERE NOT COALESCE(u.c.dayofwk BETWEEN 0 AND 6, TRUE))
      OR EXISTS (SELECT 1 FROM UNNEST(d.classes) AS u(c) WHERE NOT COALESCE(u.c.starttime BETWEEN 8 AND 22, TRUE))
      OR EXISTS (SELECT 1 FROM UNNEST(d.classes) AS u(c) WHERE NOT COALESCE(u.c.endtime BETWEEN 9 AND 23, TRUE))
      OR (d.subject IS NOT NULL AND d.subject NOT IN (SELECT id FROM subjects WHERE id IS NOT NULL))
      OR (d.semester IS NOT NULL AND d.semester NOT IN (SELECT id FROM semesters WHERE id IS NOT NULL))
      OR EXISTS (SELECT 1 FROM UNNEST(d.staff) AS u(s) WHERE u.s.staff IS NOT NULL AND u.s.staff NOT IN (SELECT id FROM people WHERE employed IS NOT NULL AND id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM courses) d)
UNION ALL
SELECT 'course_enrolments' AS table_name, (SELECT COUNT(*) FROM course_enrolments) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("student" IS NULL
      OR "course" IS NULL
      OR NOT COALESCE(grade IN ('AF', 'AS', 'CR', 'DF', 'DN', 'EC', 'FL', 'FN', 'GP', 'HD', 'LE', 'NA', 'NC', 'NF', 'PC', 'PE', 'PS', 'PT', 'RC', 'RD', 'RS', 'SS', 'SY', 'UF', 'WA', 'WC', 'WD', 'WJ', 'XE', 'A', 'B', 'C', 'D', 'E'), TRUE)
      OR NOT COALESCE(mark BETWEEN 0 AND 100, TRUE)
      OR NOT COALESCE(stueval BETWEEN 1 AND 6, TRUE)
      OR (d.student IS NOT NULL AND d.student NOT IN (SELECT id FROM people WHERE stype IS NOT NULL AND id IS NOT NULL))
      OR (d.course IS NOT NULL AND d.course NOT IN (SELECT id FROM courses WHERE id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM course_enrolments) d)
UNION ALL
SELECT 'program_enrolments' AS table_name, (SELECT COUNT(*) FROM program_enrolments) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("student" IS NULL
      OR "semester" IS NULL
      OR "program" IS NULL
      OR (d.student IS NOT NULL AND d.student NOT IN (SELECT id FROM people WHERE stype IS NOT NULL AND id IS NOT NULL))
      OR (d.semester IS NOT NULL AND d.semester NOT IN (SELECT id FROM semesters WHERE id IS NOT NULL))
      OR (d.program IS NOT NULL AND d.program NOT IN (SELECT id FROM programs WHERE id IS NOT NULL))
      OR (d.advisor IS NOT NULL AND d.advisor NOT IN (SELECT id FROM people WHERE employed IS NOT NULL AND id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM program_enrolments) d)
UNION ALL
SELECT 'affiliations' AS table_name, (SELECT COUNT(*) FROM affiliations) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ("staff" IS NULL
      OR "orgunit" IS NULL
      OR "role" IS NULL
      OR "starting" IS NULL
      OR (d.staff IS NOT NULL AND d.staff NOT IN (SELECT id FROM people WHERE employed IS NOT NULL AND id IS NOT NULL))
      OR (d.orgunit IS NOT NULL AND d.orgunit NOT IN (SELECT id FROM orgunits WHERE id IS NOT NULL))) AS bad FROM (SELECT DISTINCT * FROM affiliations) d)
