-- Quarantined visit lines per business date, site clinic and reason.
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
lines AS (SELECT DISTINCT ON (delivery_id, line_no) delivery_id, line_no, line FROM visit_lines),
split AS (
  SELECT l.delivery_id, l.line_no, d.file_path, d.business_date, d.clinic_id AS site_clinic_id, d.names, d.layout_ok,
         string_split(l.line, ',') AS f
  FROM lines l JOIN layouts2 d USING (delivery_id)
),
parsed AS (
  SELECT delivery_id, line_no, file_path, business_date, site_clinic_id,
         CASE WHEN NOT layout_ok THEN 'bad_header' WHEN len(f) <> len(names) THEN 'field_count' ELSE 'ok' END AS status,
         f, names
  FROM split
),
parse AS (
  SELECT delivery_id, line_no, file_path, business_date, site_clinic_id,
         CASE WHEN status = 'ok' THEN f[list_position(names, 'time')] END AS time_text,
         CASE WHEN status = 'ok' THEN f[list_position(names, 'clinic')] END AS clinic_text,
         CASE WHEN status = 'ok' THEN f[list_position(names, 'patient')] END AS patient_text,
         CASE WHEN status = 'ok' THEN f[list_position(names, 'doctor')] END AS doctor_text,
         CASE WHEN status = 'ok' THEN f[list_position(names, 'procedure')] END AS procedure_text,
         CASE WHEN status = 'ok' THEN f[list_position(names, 'charge')] END AS charge_text,
         status
  FROM parsed
),
checked AS (
  SELECT *,
         CASE WHEN status <> 'ok' THEN status
              WHEN NOT regexp_full_match(trim(time_text, ' '), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN 'time'
              WHEN clinic_text IS NOT NULL AND NOT regexp_full_match(trim(clinic_text, ' '), '[0-9]{1,18}') THEN 'clinic'
              WHEN NOT regexp_full_match(trim(patient_text, ' '), '[0-9]{1,18}') THEN 'patient'
              WHEN NOT regexp_full_match(trim(doctor_text, ' '), '[0-9]{1,18}') THEN 'doctor'
              WHEN NOT regexp_full_match(trim(procedure_text, ' '), '[0-9]{1,18}') THEN 'procedure'
              WHEN NOT regexp_full_match(trim(charge_text, ' '), '-?\$?[0-9]+(\.[0-9]{1,4})?') THEN 'charge'
         END AS reason
  FROM parse
),
unused AS (
  SELECT *,
         CAST(business_date AS TIMESTAMP)
           + to_seconds(CAST(split_part(trim(time_text, ' '), ':', 1) AS BIGINT) * 3600
                        + CAST(split_part(trim(time_text, ' '), ':', 2) AS BIGINT) * 60
                        + CAST(coalesce(nullif(split_part(trim(time_text, ' '), ':', 3), ''), '0') AS BIGINT)) AS visit_ts,
         coalesce(CAST(trim(clinic_text, ' ') AS BIGINT), site_clinic_id) AS clinic_id,
         CAST(trim(patient_text, ' ') AS BIGINT) AS patient_id,
         CAST(trim(doctor_text, ' ') AS BIGINT) AS doctor_id,
         CAST(trim(procedure_text, ' ') AS BIGINT) AS procedure_id,
         CAST(replace(trim(charge_text, ' '), '$', '') AS DECIMAL(19,4)) AS charge
  FROM checked WHERE reason IS NULL
)
SELECT business_date, site_clinic_id, reason, count(*) AS lines FROM checked WHERE reason IS NOT NULL GROUP BY ALL
