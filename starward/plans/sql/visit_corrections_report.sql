-- Visits recorded in more than one version: first and last version compared.
WITH v AS (SELECT DISTINCT ON (visit_id, recorded_at) * FROM visit_records),
agg AS (
  SELECT visit_id, count(*) AS versions, min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
         arg_min({'c': charge, 'p': patient_id, 'r': procedure_id, 'd': doctor_id, 'v': is_void}, recorded_at) AS f,
         arg_max({'c': charge, 'p': patient_id, 'r': procedure_id, 'd': doctor_id, 'v': is_void}, recorded_at) AS l
  FROM v GROUP BY visit_id
)
SELECT visit_id, versions, first_recorded, last_recorded, f.c AS first_charge, l.c AS last_charge,
       f.p IS DISTINCT FROM l.p AS patient_changed, f.r IS DISTINCT FROM l.r AS procedure_changed,
       f.d IS DISTINCT FROM l.d AS doctor_changed, l.v AS voided
FROM agg WHERE versions > 1
