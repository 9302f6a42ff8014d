-- Clinic snapshot rows shaped for the clinic dimension.
SELECT DISTINCT ON (snapshot_date, clinic_id)
       snapshot_date, clinic_id, substring(clinic_name, 1, 100) AS clinic_name,
       substring(city, 1, 100) AS city, substring(state, 1, 100) AS state, substring(zip, 1, 5) AS zip
FROM clinic_sites
