-- Lowest and highest mark per course.
SELECT course, MIN(mark) AS low, MAX(mark) AS high FROM course_enrolments GROUP BY course
