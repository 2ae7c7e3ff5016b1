-- Subject and semester labels.
SELECT code || ' ' || name AS label FROM subjects UNION ALL SELECT CAST(year AS VARCHAR) || term FROM semesters
