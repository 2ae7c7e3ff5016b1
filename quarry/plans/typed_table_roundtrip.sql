-- Semesters written, replaced, appended once and read back.
SELECT * FROM semesters UNION ALL SELECT * FROM semesters
