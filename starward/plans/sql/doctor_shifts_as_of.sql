-- Operational doctor shifts as of each load.
WITH loads(load_date) AS (VALUES (DATE '2024-01-01'), (DATE '2024-03-01'), (DATE '2024-05-01'), (DATE '2024-07-01')),
ranked AS (
  SELECT l.load_date, s.*,
         row_number() OVER (PARTITION BY l.load_date, s.doctors_shift_id ORDER BY s.recorded_at DESC) AS rn
  FROM loads l JOIN doctor_shift_records s ON s.recorded_at <= CAST(l.load_date AS TIMESTAMP)
)
SELECT load_date, doctors_shift_id, shift_date, clinic_id, shift_id, doctor_id, recorded_at
FROM ranked WHERE rn = 1 AND NOT is_void
