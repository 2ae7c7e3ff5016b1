-- People, courses and enrolment rows counted in one row.
SELECT (SELECT COUNT(*) FROM people) AS people, (SELECT COUNT(*) FROM courses) AS courses,
       (SELECT COUNT(*) FROM course_enrolments) AS enrolment_rows
