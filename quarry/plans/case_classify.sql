-- Enrolment rows labelled by mark band.
SELECT student, course, mark, CASE WHEN mark IS NULL THEN 'unmarked' WHEN mark < 0 OR mark > 100 THEN 'invalid'
  WHEN mark >= 85 THEN 'high distinction' WHEN mark >= 50 THEN 'pass' ELSE 'fail' END AS band FROM course_enrolments
