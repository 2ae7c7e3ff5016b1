-- Students with no course enrolment.
SELECT id FROM people WHERE stype IS NOT NULL EXCEPT SELECT student FROM course_enrolments
