-- Non-null marks per course.
SELECT course, COUNT(mark) AS marks FROM course_enrolments GROUP BY course
