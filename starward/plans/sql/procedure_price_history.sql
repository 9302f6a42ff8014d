-- List-price changes between consecutive catalog snapshots.
WITH c AS (SELECT DISTINCT ON (snapshot_date, procedure_id) snapshot_date, procedure_id, charge FROM procedure_catalog),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM c))
SELECT cur.procedure_id, cur.snapshot_date AS changed_on, old.charge AS old_charge, cur.charge AS new_charge,
       CASE WHEN old.charge <> 0 THEN CAST((cur.charge - old.charge) / old.charge * 100 AS DOUBLE) END AS pct_change
FROM c cur JOIN d ON cur.snapshot_date = d.snapshot_date
JOIN c old ON old.snapshot_date = d.prev AND old.procedure_id = cur.procedure_id
WHERE cur.charge IS DISTINCT FROM old.charge
