-- People enrolled in a course of 2011 S1.
SELECT id, name FROM people WHERE id IN (SELECT e.student FROM course_enrolments e JOIN courses co ON co.id = e.course
  JOIN semesters se ON se.id = co.semester WHERE se.year = 2011 AND se.term = 'S1')
