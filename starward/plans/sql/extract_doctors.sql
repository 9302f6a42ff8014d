-- Doctor snapshot rows shaped for the doctor dimension.
SELECT DISTINCT ON (snapshot_date, doctor_id)
       snapshot_date, doctor_id,
       substring(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), 1, 100) AS full_name,
       substring(email_address, 1, 100) AS email_address, substring(city, 1, 100) AS city,
       substring(state, 1, 100) AS state, substring(zip, 1, 5) AS zip
FROM doctor_snapshots
