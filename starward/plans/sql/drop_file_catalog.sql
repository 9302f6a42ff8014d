-- Every delivered drop file with its business date, clinic, layout, line count, redelivery rank and lateness.
WITH layouts AS (
  SELECT delivery_id, file_path, site_code, kind, arrived_at,
         CAST(try_strptime(substring(string_split(file_path, '/')[-1], 1, 8), '%Y%m%d') AS DATE) AS business_date,
         TRY_CAST(regexp_extract(site_code, '_([^_]*)$', 1) AS BIGINT) AS clinic_id,
         list_transform(string_split(CASE WHEN starts_with(header, chr(65279)) THEN substring(header, 2) ELSE header END, ','),
                        lambda n: lower(trim(n, ' '))) AS names
  FROM drop_files
),
layouts2 AS (
  SELECT *, array_to_string(names, ',') AS columns_text,
         CASE kind WHEN 'Visits' THEN list_sort(names) IN (['charge', 'doctor', 'patient', 'procedure', 'time'],
                                                           ['charge', 'clinic', 'doctor', 'patient', 'procedure', 'time'])
                   WHEN 'NewPatients' THEN list_sort(names) = ['address', 'city', 'email', 'fname', 'lname', 'state', 'zipcode']
                   ELSE false END AS layout_ok
  FROM layouts
),
counts AS (
  SELECT delivery_id, count(*) AS line_rows FROM (SELECT delivery_id FROM visit_lines UNION ALL SELECT delivery_id FROM patient_lines)
  GROUP BY delivery_id
)
SELECT d.delivery_id, d.file_path, d.kind, d.business_date, d.clinic_id, d.columns_text, d.layout_ok,
       coalesce(c.line_rows, 0) AS line_rows,
       CAST(row_number() OVER (PARTITION BY d.file_path ORDER BY d.arrived_at, d.delivery_id) AS INT) AS delivery_rank,
       CAST(date_diff('day', d.business_date, CAST(d.arrived_at AS DATE)) AS INT) AS days_late
FROM layouts2 d LEFT JOIN counts c USING (delivery_id)
