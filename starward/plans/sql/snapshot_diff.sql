-- Every id of consecutive snapshots classified insert, delete, update or unchanged, with the changed columns.
WITH p AS (SELECT DISTINCT ON (snapshot_date, patient_id) * FROM patient_snapshots),
d AS (SELECT DISTINCT ON (snapshot_date, doctor_id) * FROM doctor_snapshots),
c AS (SELECT DISTINCT ON (snapshot_date, clinic_id) * FROM clinic_sites),
r AS (SELECT DISTINCT ON (snapshot_date, procedure_id) * FROM procedure_catalog),
pd AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM p)),
dd AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM d)),
cd AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM c)),
rd AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM r)),
pj AS (
  SELECT coalesce(cur.snapshot_date, nx.snapshot_date) AS snapshot_date, coalesce(cur.patient_id, old.patient_id) AS id,
         cur.patient_id IS NOT NULL AS in_cur, old.patient_id IS NOT NULL AS in_prev,
         concat_ws(',',
           CASE WHEN cur.fname IS DISTINCT FROM old.fname THEN 'fname' END,
           CASE WHEN cur.lname IS DISTINCT FROM old.lname THEN 'lname' END,
           CASE WHEN cur.email IS DISTINCT FROM old.email THEN 'email' END,
           CASE WHEN cur.address IS DISTINCT FROM old.address THEN 'address' END,
           CASE WHEN cur.city IS DISTINCT FROM old.city THEN 'city' END,
           CASE WHEN cur.state IS DISTINCT FROM old.state THEN 'state' END,
           CASE WHEN cur.zip_code IS DISTINCT FROM old.zip_code THEN 'zip_code' END) AS diff
  FROM (p cur JOIN pd ON pd.snapshot_date = cur.snapshot_date)
  FULL JOIN (p old JOIN pd nx ON nx.prev = old.snapshot_date)
    ON cur.snapshot_date = nx.snapshot_date AND cur.patient_id = old.patient_id
),
dj AS (
  SELECT coalesce(cur.snapshot_date, nx.snapshot_date) AS snapshot_date, coalesce(cur.doctor_id, old.doctor_id) AS id,
         cur.doctor_id IS NOT NULL AS in_cur, old.doctor_id IS NOT NULL AS in_prev,
         concat_ws(',',
           CASE WHEN cur.first_name IS DISTINCT FROM old.first_name THEN 'first_name' END,
           CASE WHEN cur.last_name IS DISTINCT FROM old.last_name THEN 'last_name' END,
           CASE WHEN cur.email_address IS DISTINCT FROM old.email_address THEN 'email_address' END,
           CASE WHEN cur.city IS DISTINCT FROM old.city THEN 'city' END,
           CASE WHEN cur.state IS DISTINCT FROM old.state THEN 'state' END,
           CASE WHEN cur.zip IS DISTINCT FROM old.zip THEN 'zip' END) AS diff
  FROM (d cur JOIN dd ON dd.snapshot_date = cur.snapshot_date)
  FULL JOIN (d old JOIN dd nx ON nx.prev = old.snapshot_date)
    ON cur.snapshot_date = nx.snapshot_date AND cur.doctor_id = old.doctor_id
),
cj AS (
  SELECT coalesce(cur.snapshot_date, nx.snapshot_date) AS snapshot_date, coalesce(cur.clinic_id, old.clinic_id) AS id,
         cur.clinic_id IS NOT NULL AS in_cur, old.clinic_id IS NOT NULL AS in_prev,
         concat_ws(',',
           CASE WHEN cur.clinic_name IS DISTINCT FROM old.clinic_name THEN 'clinic_name' END,
           CASE WHEN cur.city IS DISTINCT FROM old.city THEN 'city' END,
           CASE WHEN cur.state IS DISTINCT FROM old.state THEN 'state' END,
           CASE WHEN cur.zip IS DISTINCT FROM old.zip THEN 'zip' END) AS diff
  FROM (c cur JOIN cd ON cd.snapshot_date = cur.snapshot_date)
  FULL JOIN (c old JOIN cd nx ON nx.prev = old.snapshot_date)
    ON cur.snapshot_date = nx.snapshot_date AND cur.clinic_id = old.clinic_id
),
rj AS (
  SELECT coalesce(cur.snapshot_date, nx.snapshot_date) AS snapshot_date, coalesce(cur.procedure_id, old.procedure_id) AS id,
         cur.procedure_id IS NOT NULL AS in_cur, old.procedure_id IS NOT NULL AS in_prev,
         concat_ws(',',
           CASE WHEN cur.procedure_name IS DISTINCT FROM old.procedure_name THEN 'procedure_name' END,
           CASE WHEN cur.procedure_desc IS DISTINCT FROM old.procedure_desc THEN 'procedure_desc' END,
           CASE WHEN cur.charge IS DISTINCT FROM old.charge THEN 'charge' END) AS diff
  FROM (r cur JOIN rd ON rd.snapshot_date = cur.snapshot_date)
  FULL JOIN (r old JOIN rd nx ON nx.prev = old.snapshot_date)
    ON cur.snapshot_date = nx.snapshot_date AND cur.procedure_id = old.procedure_id
),
al AS (
  SELECT 'patient' AS entity, * FROM pj UNION ALL SELECT 'doctor', * FROM dj
  UNION ALL SELECT 'clinic', * FROM cj UNION ALL SELECT 'procedure', * FROM rj
)
SELECT entity, snapshot_date, id,
       CASE WHEN in_cur AND NOT in_prev THEN 'insert' WHEN NOT in_cur THEN 'delete'
            WHEN diff <> '' THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN in_cur AND in_prev AND diff <> '' THEN diff END AS changed_columns
FROM al
