-- Visits and doctor shifts in force at the last load whose ids have no parent in that day's snapshots.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY recorded_at DESC) rn
                 FROM visit_records WHERE recorded_at <= TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1 AND NOT is_void
), s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doctors_shift_id ORDER BY recorded_at DESC) rn
                 FROM doctor_shift_records WHERE recorded_at <= TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1 AND NOT is_void
),
c AS (SELECT clinic_id AS id FROM clinic_sites WHERE snapshot_date = DATE '2024-07-01'),
p AS (SELECT patient_id AS id FROM patient_snapshots WHERE snapshot_date = DATE '2024-07-01'),
d AS (SELECT doctor_id AS id FROM doctor_snapshots WHERE snapshot_date = DATE '2024-07-01'),
r AS (SELECT procedure_id AS id FROM procedure_catalog WHERE snapshot_date = DATE '2024-07-01')
SELECT 'visit' AS child, visit_id AS child_id, 'clinic' AS reference, clinic_id AS missing_id FROM v WHERE clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT id FROM c)
UNION ALL SELECT 'visit', visit_id, 'patient', patient_id FROM v WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM p)
UNION ALL SELECT 'visit', visit_id, 'doctor', doctor_id FROM v WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT id FROM d)
UNION ALL SELECT 'visit', visit_id, 'procedure', procedure_id FROM v WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT id FROM r)
UNION ALL SELECT 'shift', doctors_shift_id, 'clinic', clinic_id FROM s WHERE clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT id FROM c)
UNION ALL SELECT 'shift', doctors_shift_id, 'shift', shift_id FROM s WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shift_types)
UNION ALL SELECT 'shift', doctors_shift_id, 'doctor', doctor_id FROM s WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT id FROM d)
