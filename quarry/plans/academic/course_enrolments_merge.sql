-- One current row per (student, course): the latest recorded result.
SELECT student, course, arg_max(mark, recorded_at) AS mark, arg_max(grade, recorded_at) AS grade,
       arg_max(stueval, recorded_at) AS stueval, MAX(recorded_at) AS recorded_at
FROM (SELECT DISTINCT * FROM course_enrolments) GROUP BY student, course
