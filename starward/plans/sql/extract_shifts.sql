-- Shift types as whole seconds of the day, their HH:mm:ss text and the hour boundaries crossed.
WITH parts AS (
  SELECT shift_id,
         CAST(split_part(shift_start, ':', 1) AS INT) * 3600 + CAST(split_part(shift_start, ':', 2) AS INT) * 60
           + CAST(round(CAST(coalesce(nullif(split_part(shift_start, ':', 3), ''), '0') AS DECIMAL(12,6)), 0) AS INT) AS start_s,
         CAST(split_part(shift_end, ':', 1) AS INT) * 3600 + CAST(split_part(shift_end, ':', 2) AS INT) * 60
           + CAST(round(CAST(coalesce(nullif(split_part(shift_end, ':', 3), ''), '0') AS DECIMAL(12,6)), 0) AS INT) AS end_s
  FROM shift_types
)
SELECT shift_id, start_s, end_s,
       printf('%02d:%02d:%02d', start_s // 3600, (start_s % 3600) // 60, start_s % 60) AS start_text,
       printf('%02d:%02d:%02d', end_s // 3600, (end_s % 3600) // 60, end_s % 60) AS end_text,
       CAST(floor(end_s / 3600) - floor(start_s / 3600) AS INT) AS hours_worked
FROM parts
