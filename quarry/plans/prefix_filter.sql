-- Institution numbers starting 313 and subject codes starting COMP.
SELECT CAST(uid AS VARCHAR) AS value, 'people.uid' AS source FROM people WHERE CAST(uid AS VARCHAR) LIKE '313%'
UNION ALL
SELECT code, 'subjects.code' FROM subjects WHERE code LIKE 'COMP%'
