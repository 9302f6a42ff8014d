-- Distinct doctors on shift per clinic, date and hour at the last load; overnight hours fall on the next date.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doctors_shift_id ORDER BY recorded_at DESC) rn FROM doctor_shift_records WHERE recorded_at <= TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1 AND NOT is_void),
k AS (SELECT shift_id, CAST(split_part(shift_start, ':', 1) AS INT) * 3600 + CAST(split_part(shift_start, ':', 2) AS INT) * 60 + CAST(round(CAST(coalesce(nullif(split_part(shift_start, ':', 3), ''), '0') AS DECIMAL(12,6)), 0) AS INT) AS start_s, CAST(split_part(shift_end, ':', 1) AS INT) * 3600 + CAST(split_part(shift_end, ':', 2) AS INT) * 60 + CAST(round(CAST(coalesce(nullif(split_part(shift_end, ':', 3), ''), '0') AS DECIMAL(12,6)), 0) AS INT) AS end_s FROM shift_types),
b AS (
  SELECT s.clinic_id, s.doctor_id, s.shift_date, k.start_s,
         CASE WHEN k.end_s <= k.start_s THEN k.end_s + 86400 ELSE k.end_s END AS end_s
  FROM s JOIN k USING (shift_id)
),
h AS (SELECT b.*, g.h FROM b, range(0, 48) g(h) WHERE g.h * 3600 >= b.start_s AND g.h * 3600 < b.end_s)
SELECT clinic_id, CAST(shift_date + CAST(h // 24 AS INT) AS DATE) AS on_date, CAST(h % 24 AS INT) AS hour,
       count(DISTINCT doctor_id) AS doctors
FROM h GROUP BY ALL
