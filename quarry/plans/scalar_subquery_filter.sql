-- Semesters of the latest year.
SELECT * FROM semesters WHERE year = (SELECT MAX(year) FROM semesters)
