-- Days between a desk's first and last visit file on which it sent none.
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
v AS (SELECT site_code, string_split(file_path, '/')[2] AS desk, business_date FROM layouts
      WHERE kind = 'Visits' AND business_date IS NOT NULL),
spans AS (SELECT site_code, desk, min(business_date) AS a, max(business_date) AS b FROM v GROUP BY ALL),
days AS (SELECT site_code, desk, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans)
SELECT * FROM days d
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.site_code = d.site_code AND v.desk = d.desk AND v.business_date = d.missing_date)
