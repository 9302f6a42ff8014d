-- Versions stored more than once in the versioned tables.
SELECT 'visit_records' AS table_name, visit_id AS id, recorded_at, count(*) AS copies
FROM visit_records GROUP BY visit_id, recorded_at HAVING count(*) > 1
UNION ALL
SELECT 'doctor_shift_records', doctors_shift_id, recorded_at, count(*)
FROM doctor_shift_records GROUP BY doctors_shift_id, recorded_at HAVING count(*) > 1
