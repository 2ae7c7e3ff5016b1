-- Distinct subject and semester offerings.
SELECT DISTINCT subject, semester FROM courses
