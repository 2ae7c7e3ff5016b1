-- Subjects that no course offers.
SELECT id, code FROM subjects s WHERE NOT EXISTS (SELECT 1 FROM courses co WHERE co.subject = s.id)
