-- Orphaned references per declared reference.
SELECT 'course_enrolments.student' AS child, 'students' AS parent, COUNT(*) AS orphan_rows FROM (SELECT student AS v FROM course_enrolments) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM people WHERE stype IS NOT NULL) p WHERE p.id = x.v)
UNION ALL
SELECT 'course_enrolments.course' AS child, 'courses.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT course AS v FROM course_enrolments) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM courses) p WHERE p.id = x.v)
UNION ALL
SELECT 'courses.subject' AS child, 'subjects.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT subject AS v FROM courses) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM subjects) p WHERE p.id = x.v)
UNION ALL
SELECT 'courses.semester' AS child, 'semesters.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT semester AS v FROM courses) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM semesters) p WHERE p.id = x.v)
UNION ALL
SELECT 'courses.staff.staff' AS child, 'staff' AS parent, COUNT(*) AS orphan_rows FROM (SELECT s.s.staff AS v FROM courses CROSS JOIN UNNEST(courses.staff) AS s(s)) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM people WHERE employed IS NOT NULL) p WHERE p.id = x.v)
UNION ALL
SELECT 'program_enrolments.student' AS child, 'students' AS parent, COUNT(*) AS orphan_rows FROM (SELECT student AS v FROM program_enrolments) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM people WHERE stype IS NOT NULL) p WHERE p.id = x.v)
UNION ALL
SELECT 'program_enrolments.semester' AS child, 'semesters.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT semester AS v FROM program_enrolments) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM semesters) p WHERE p.id = x.v)
UNION ALL
SELECT 'program_enrolments.program' AS child, 'programs.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT program AS v FROM program_enrolments) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM programs) p WHERE p.id = x.v)
UNION ALL
SELECT 'program_enrolments.advisor' AS child, 'staff' AS parent, COUNT(*) AS orphan_rows FROM (SELECT advisor AS v FROM program_enrolments) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM people WHERE employed IS NOT NULL) p WHERE p.id = x.v)
UNION ALL
SELECT 'programs.offeredby' AS child, 'orgunits.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT offeredby AS v FROM programs) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM orgunits) p WHERE p.id = x.v)
UNION ALL
SELECT 'subjects.offeredby' AS child, 'orgunits.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT offeredby AS v FROM subjects) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM orgunits) p WHERE p.id = x.v)
UNION ALL
SELECT 'subjects.replaces' AS child, 'subjects.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT replaces AS v FROM subjects) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM subjects) p WHERE p.id = x.v)
UNION ALL
SELECT 'orgunits.parent' AS child, 'orgunits.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT parent AS v FROM orgunits) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM orgunits) p WHERE p.id = x.v)
UNION ALL
SELECT 'affiliations.staff' AS child, 'staff' AS parent, COUNT(*) AS orphan_rows FROM (SELECT staff AS v FROM affiliations) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM people WHERE employed IS NOT NULL) p WHERE p.id = x.v)
UNION ALL
SELECT 'affiliations.orgunit' AS child, 'orgunits.id' AS parent, COUNT(*) AS orphan_rows FROM (SELECT orgunit AS v FROM affiliations) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM orgunits) p WHERE p.id = x.v)
UNION ALL
SELECT 'people.supervisor' AS child, 'staff' AS parent, COUNT(*) AS orphan_rows FROM (SELECT supervisor AS v FROM people) x WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM people WHERE employed IS NOT NULL) p WHERE p.id = x.v)
