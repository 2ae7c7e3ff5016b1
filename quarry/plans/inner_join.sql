-- Enrolment rows with subject code and semester name.
SELECT e.student, e.course, s.code, se.name AS term_name, e.mark FROM course_enrolments e
JOIN courses co ON co.id = e.course JOIN subjects s ON s.id = co.subject JOIN semesters se ON se.id = co.semester
