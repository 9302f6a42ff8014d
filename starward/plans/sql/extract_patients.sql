-- Patient snapshot rows shaped for the patient dimension.
SELECT DISTINCT ON (snapshot_date, patient_id)
       snapshot_date, patient_id,
       substring(coalesce(fname, '') || ' ' || coalesce(lname, ''), 1, 100) AS full_name,
       substring(city, 1, 100) AS city, substring(state, 1, 100) AS state, zip_code
FROM patient_snapshots
