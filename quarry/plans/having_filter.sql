-- Semesters with at least 100 students holding 3 marks.
SELECT semester, COUNT(*) AS students FROM (SELECT co.semester, e.student FROM (SELECT DISTINCT student, course, mark FROM course_enrolments) e JOIN courses co ON co.id = e.course
  WHERE e.mark >= 0 GROUP BY co.semester, e.student HAVING COUNT(*) >= 3) GROUP BY semester HAVING COUNT(*) >= 100
