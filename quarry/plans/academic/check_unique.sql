-- Repeated values of every declared key.
SELECT 'people' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM people WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'people' AS table_name, 'uid' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM people WHERE uid IS NOT NULL GROUP BY uid HAVING COUNT(*) > 1)
UNION ALL
SELECT 'semesters' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM semesters WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'semesters' AS table_name, 'uid' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM semesters WHERE uid IS NOT NULL GROUP BY uid HAVING COUNT(*) > 1)
UNION ALL
SELECT 'orgunits' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM orgunits WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'programs' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM programs WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'subjects' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM subjects WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'courses' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM courses WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'program_enrolments' AS table_name, 'id' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM program_enrolments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'course_enrolments' AS table_name, 'student,course' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM course_enrolments WHERE student IS NOT NULL AND course IS NOT NULL GROUP BY student, course HAVING COUNT(*) > 1)
UNION ALL
SELECT 'affiliations' AS table_name, 'staff,orgunit,role,starting' AS key_columns, COUNT(*) AS repeated_keys, COALESCE(SUM(n - 1), 0) AS surplus_rows
FROM (SELECT COUNT(*) AS n FROM affiliations WHERE staff IS NOT NULL AND orgunit IS NOT NULL AND role IS NOT NULL AND starting IS NOT NULL GROUP BY staff, orgunit, role, starting HAVING COUNT(*) > 1)
