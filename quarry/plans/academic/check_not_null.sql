-- Nulls in every declared required column.
SELECT 'people' AS table_name, 'given' AS column_name, COUNT(*) FILTER (WHERE "given" IS NULL) AS null_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'sortname' AS column_name, COUNT(*) FILTER (WHERE "sortname" IS NULL) AS null_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE "name" IS NULL) AS null_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'email' AS column_name, COUNT(*) FILTER (WHERE "email" IS NULL) AS null_rows FROM people
UNION ALL
SELECT 'orgunits' AS table_name, 'utype' AS column_name, COUNT(*) FILTER (WHERE "utype" IS NULL) AS null_rows FROM orgunits
UNION ALL
SELECT 'orgunits' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE "name" IS NULL) AS null_rows FROM orgunits
UNION ALL
SELECT 'semesters' AS table_name, 'uid' AS column_name, COUNT(*) FILTER (WHERE "uid" IS NULL) AS null_rows FROM semesters
UNION ALL
SELECT 'semesters' AS table_name, 'term' AS column_name, COUNT(*) FILTER (WHERE "term" IS NULL) AS null_rows FROM semesters
UNION ALL
SELECT 'semesters' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE "name" IS NULL) AS null_rows FROM semesters
UNION ALL
SELECT 'semesters' AS table_name, 'longname' AS column_name, COUNT(*) FILTER (WHERE "longname" IS NULL) AS null_rows FROM semesters
UNION ALL
SELECT 'semesters' AS table_name, 'starting' AS column_name, COUNT(*) FILTER (WHERE "starting" IS NULL) AS null_rows FROM semesters
UNION ALL
SELECT 'semesters' AS table_name, 'ending' AS column_name, COUNT(*) FILTER (WHERE "ending" IS NULL) AS null_rows FROM semesters
UNION ALL
SELECT 'programs' AS table_name, 'code' AS column_name, COUNT(*) FILTER (WHERE "code" IS NULL) AS null_rows FROM programs
UNION ALL
SELECT 'programs' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE "name" IS NULL) AS null_rows FROM programs
UNION ALL
SELECT 'subjects' AS table_name, 'code' AS column_name, COUNT(*) FILTER (WHERE "code" IS NULL) AS null_rows FROM subjects
UNION ALL
SELECT 'subjects' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE "name" IS NULL) AS null_rows FROM subjects
UNION ALL
SELECT 'courses' AS table_name, 'subject' AS column_name, COUNT(*) FILTER (WHERE "subject" IS NULL) AS null_rows FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'semester' AS column_name, COUNT(*) FILTER (WHERE "semester" IS NULL) AS null_rows FROM courses
UNION ALL
SELECT 'program_enrolments' AS table_name, 'student' AS column_name, COUNT(*) FILTER (WHERE "student" IS NULL) AS null_rows FROM program_enrolments
UNION ALL
SELECT 'program_enrolments' AS table_name, 'semester' AS column_name, COUNT(*) FILTER (WHERE "semester" IS NULL) AS null_rows FROM program_enrolments
UNION ALL
SELECT 'program_enrolments' AS table_name, 'program' AS column_name, COUNT(*) FILTER (WHERE "program" IS NULL) AS null_rows FROM program_enrolments
UNION ALL
SELECT 'affiliations' AS table_name, 'staff' AS column_name, COUNT(*) FILTER (WHERE "staff" IS NULL) AS null_rows FROM affiliations
UNION ALL
SELECT 'affiliations' AS table_name, 'orgunit' AS column_name, COUNT(*) FILTER (WHERE "orgunit" IS NULL) AS null_rows FROM affiliations
UNION ALL
SELECT 'affiliations' AS table_name, 'role' AS column_name, COUNT(*) FILTER (WHERE "role" IS NULL) AS null_rows FROM affiliations
UNION ALL
SELECT 'affiliations' AS table_name, 'starting' AS column_name, COUNT(*) FILTER (WHERE "starting" IS NULL) AS null_rows FROM affiliations
UNION ALL
SELECT 'course_enrolments' AS table_name, 'student' AS column_name, COUNT(*) FILTER (WHERE "student" IS NULL) AS null_rows FROM course_enrolments
UNION ALL
SELECT 'course_enrolments' AS table_name, 'course' AS column_name, COUNT(*) FILTER (WHERE "course" IS NULL) AS null_rows FROM course_enrolments
