-- Pairs of bookings in force at the last load of one doctor on one date whose second spans overlap.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doctors_shift_id ORDER BY recorded_at DESC) rn FROM doctor_shift_records WHERE recorded_at <= TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1 AND NOT is_void),
k AS (SELECT shift_id, CAST(split_part(shift_start, ':', 1) AS INT) * 3600 + CAST(split_part(shift_start, ':', 2) AS INT) * 60 + CAST(round(CAST(coalesce(nullif(split_part(shift_start, ':', 3), ''), '0') AS DECIMAL(12,6)), 0) AS INT) AS start_s, CAST(split_part(shift_end, ':', 1) AS INT) * 3600 + CAST(split_part(shift_end, ':', 2) AS INT) * 60 + CAST(round(CAST(coalesce(nullif(split_part(shift_end, ':', 3), ''), '0') AS DECIMAL(12,6)), 0) AS INT) AS end_s FROM shift_types),
b AS (
  SELECT s.doctors_shift_id, s.doctor_id, s.shift_date, s.shift_id, k.start_s,
         CASE WHEN k.end_s <= k.start_s THEN k.end_s + 86400 ELSE k.end_s END AS end_s
  FROM s JOIN k USING (shift_id)
)
SELECT a.doctor_id, a.shift_date, a.doctors_shift_id AS first_id, c.doctors_shift_id AS second_id,
       a.shift_id AS first_shift, c.shift_id AS second_shift
FROM b a JOIN b c ON a.doctor_id = c.doctor_id AND a.shift_date = c.shift_date
 AND a.doctors_shift_id < c.doctors_shift_id AND a.start_s < c.end_s AND c.start_s < a.end_s
