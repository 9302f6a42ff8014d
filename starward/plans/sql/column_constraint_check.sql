-- Null counts of every not-null dimension column per table and snapshot date.
SELECT 'patient_snapshots' AS table_name, snapshot_date, c.column_name,
       count(*) FILTER (WHERE CASE c.column_name WHEN 'fname' THEN fname IS NULL WHEN 'lname' THEN lname IS NULL
                        WHEN 'city' THEN city IS NULL WHEN 'state' THEN state IS NULL ELSE zip_code IS NULL END) AS nulls,
       count(*) AS rows
FROM patient_snapshots, (VALUES ('fname'), ('lname'), ('city'), ('state'), ('zip_code')) c(column_name)
GROUP BY snapshot_date, c.column_name
UNION ALL
SELECT 'doctor_snapshots', snapshot_date, c.column_name,
       count(*) FILTER (WHERE CASE c.column_name WHEN 'first_name' THEN first_name IS NULL WHEN 'last_name' THEN last_name IS NULL
                        WHEN 'email_address' THEN email_address IS NULL WHEN 'city' THEN city IS NULL
                        WHEN 'state' THEN state IS NULL ELSE zip IS NULL END),
       count(*)
FROM doctor_snapshots, (VALUES ('first_name'), ('last_name'), ('email_address'), ('city'), ('state'), ('zip')) c(column_name)
GROUP BY snapshot_date, c.column_name
UNION ALL
SELECT 'clinic_sites', snapshot_date, c.column_name,
       count(*) FILTER (WHERE CASE c.column_name WHEN 'clinic_name' THEN clinic_name IS NULL WHEN 'city' THEN city IS NULL
                        WHEN 'state' THEN state IS NULL ELSE zip IS NULL END),
       count(*)
FROM clinic_sites, (VALUES ('clinic_name'), ('city'), ('state'), ('zip')) c(column_name)
GROUP BY snapshot_date, c.column_name
UNION ALL
SELECT 'procedure_catalog', snapshot_date, c.column_name,
       count(*) FILTER (WHERE CASE c.column_name WHEN 'procedure_name' THEN procedure_name IS NULL
                        WHEN 'procedure_desc' THEN procedure_desc IS NULL ELSE charge IS NULL END),
       count(*)
FROM procedure_catalog, (VALUES ('procedure_name'), ('procedure_desc'), ('charge')) c(column_name)
GROUP BY snapshot_date, c.column_name
