-- Rows breaking each declared value rule; a null value passes.
SELECT 'people.email' AS rule, COUNT(*) FILTER (WHERE NOT (email LIKE '%@%')) AS violations FROM people
UNION ALL
SELECT 'orgunits.email' AS rule, COUNT(*) FILTER (WHERE NOT (email LIKE '%@%')) AS violations FROM orgunits
UNION ALL
SELECT 'orgunits.website' AS rule, COUNT(*) FILTER (WHERE NOT (starts_with(website, 'http://'))) AS violations FROM orgunits
UNION ALL
SELECT 'courses.homepage' AS rule, COUNT(*) FILTER (WHERE NOT (starts_with(homepage, 'http://'))) AS violations FROM courses
UNION ALL
SELECT 'programs.career' AS rule, COUNT(*) FILTER (WHERE NOT (career IN ('UG','PG','HY','RS','NA'))) AS violations FROM programs
UNION ALL
SELECT 'subjects.career' AS rule, COUNT(*) FILTER (WHERE NOT (career IN ('UG','PG','HY','RS','NA'))) AS violations FROM subjects
UNION ALL
SELECT 'course_enrolments.grade' AS rule, COUNT(*) FILTER (WHERE NOT (grade IN ('AF', 'AS', 'CR', 'DF', 'DN', 'EC', 'FL', 'FN', 'GP', 'HD', 'LE', 'NA', 'NC', 'NF', 'PC', 'PE', 'PS', 'PT', 'RC', 'RD', 'RS', 'SS', 'SY', 'UF', 'WA', 'WC', 'WD', 'WJ', 'XE', 'A', 'B', 'C', 'D', 'E'))) AS violations FROM course_enrolments
UNION ALL
SELECT 'semesters.year' AS rule, COUNT(*) FILTER (WHERE NOT (year > 1945)) AS violations FROM semesters
UNION ALL
SELECT 'semesters.term' AS rule, COUNT(*) FILTER (WHERE NOT (term IN ('S1','S2','X1','X2'))) AS violations FROM semesters
UNION ALL
SELECT 'people.gender' AS rule, COUNT(*) FILTER (WHERE NOT (gender IN ('m','f'))) AS violations FROM people
UNION ALL
SELECT 'people.stype' AS rule, COUNT(*) FILTER (WHERE NOT (stype IN ('local','intl'))) AS violations FROM people
UNION ALL
SELECT 'programs.uoc' AS rule, COUNT(*) FILTER (WHERE NOT (uoc >= 0)) AS violations FROM programs
UNION ALL
SELECT 'subjects.uoc' AS rule, COUNT(*) FILTER (WHERE NOT (uoc >= 0)) AS violations FROM subjects
UNION ALL
SELECT 'course_enrolments.mark' AS rule, COUNT(*) FILTER (WHERE NOT (mark BETWEEN 0 AND 100)) AS violations FROM course_enrolments
UNION ALL
SELECT 'course_enrolments.stueval' AS rule, COUNT(*) FILTER (WHERE NOT (stueval BETWEEN 1 AND 6)) AS violations FROM course_enrolments
UNION ALL
SELECT 'courses.classes.dayofwk', COUNT(*) FILTER (WHERE NOT (c.c.dayofwk BETWEEN 0 AND 6)) FROM courses CROSS JOIN UNNEST(courses.classes) AS c(c)
UNION ALL
SELECT 'courses.classes.starttime', COUNT(*) FILTER (WHERE NOT (c.c.starttime BETWEEN 8 AND 22)) FROM courses CROSS JOIN UNNEST(courses.classes) AS c(c)
UNION ALL
SELECT 'courses.classes.endtime', COUNT(*) FILTER (WHERE NOT (c.c.endtime BETWEEN 9 AND 23)) FROM courses CROSS JOIN UNNEST(courses.classes) AS c(c)
