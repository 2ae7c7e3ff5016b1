-- Program enrolments whose student has a course that semester.
SELECT pe.student, pe.semester, pe.id, pe.program FROM program_enrolments pe WHERE EXISTS (
  SELECT 1 FROM course_enrolments e JOIN courses co ON co.id = e.course WHERE e.student = pe.student AND co.semester = pe.semester)
