-- Files delivered more than once and whether every delivery carried the same header and lines.
WITH f AS (SELECT * FROM drop_files),
multi AS (
  SELECT file_path, count(*) AS deliveries, count(DISTINCT header) AS headers,
         arg_min(delivery_id, (arrived_at, delivery_id)) AS first_delivery_id,
         arg_max(delivery_id, (arrived_at, delivery_id)) AS last_delivery_id
  FROM f GROUP BY file_path HAVING count(*) >= 2
),
lines AS (SELECT DISTINCT delivery_id, line_no, line FROM (SELECT * FROM visit_lines UNION ALL SELECT * FROM patient_lines)),
holders AS (
  SELECT f.file_path, l.line_no, l.line, count(*) AS n FROM lines l JOIN f USING (delivery_id) GROUP BY ALL
)
SELECT m.file_path, m.deliveries,
       m.headers = 1 AND NOT EXISTS (SELECT 1 FROM holders h WHERE h.file_path = m.file_path AND h.n < m.deliveries) AS identical,
       m.first_delivery_id, m.last_delivery_id
FROM multi m
