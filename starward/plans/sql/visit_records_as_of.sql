-- Operational visits as of each load: the latest version recorded by the load's midnight, voids removed.
WITH loads(load_date) AS (VALUES (DATE '2024-01-01'), (DATE '2024-03-01'), (DATE '2024-05-01'), (DATE '2024-07-01')),
ranked AS (
  SELECT l.load_date, v.*,
         row_number() OVER (PARTITION BY l.load_date, v.visit_id ORDER BY v.recorded_at DESC) AS rn
  FROM loads l JOIN visit_records v ON v.recorded_at <= CAST(l.load_date AS TIMESTAMP)
)
SELECT load_date, visit_id, visit_ts, clinic_id, patient_id, doctor_id, procedure_id, charge, recorded_at
FROM ranked WHERE rn = 1 AND NOT is_void
