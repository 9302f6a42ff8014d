-- Procedure catalog rows shaped for the procedure dimension.
SELECT DISTINCT ON (snapshot_date, procedure_id)
       snapshot_date, procedure_id, substring(procedure_name, 1, 100) AS procedure_name,
       substring(procedure_desc, 1, 1000) AS procedure_desc, CAST(charge AS DECIMAL(19,4)) AS charge
FROM procedure_catalog
