-- High-grade marks from 85 to 100, or the top evaluation.
SELECT * FROM course_enrolments WHERE (mark BETWEEN 85 AND 100 AND grade IN ('HD', 'DN')) OR stueval = 6
