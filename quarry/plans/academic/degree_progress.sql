WITH passed AS (
  SELECT DISTINCT e.student, s.id, s.uoc
  FROM course_enrolments e JOIN courses c ON c.id = e.course JOIN subjects s ON s.id = c.subject WHERE e.mark >= 50
),
enrolled AS (
  SELECT pe.student, pe.program, p.uoc AS required,
         CAST(coalesce((SELECT sum(uoc) FROM passed WHERE passed.student = pe.student), 0) AS BIGINT) AS earned
  FROM (SELECT DISTINCT student, program FROM program_enrolments) pe JOIN programs p ON p.id = pe.program
)
SELECT student, program, earned, required, earned >= required AS completed FROM enrolled
