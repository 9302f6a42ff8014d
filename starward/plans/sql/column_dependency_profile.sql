WITH cells AS (
    SELECT 'patient_snapshots' AS table_name, snapshot_date, n, c.name, c.value
    FROM (SELECT *, row_number() OVER () AS n FROM patient_snapshots), LATERAL (VALUES ('fname', fname::VARCHAR), ('lname', lname::VARCHAR), ('email', email::VARCHAR), ('address', address::VARCHAR), ('city', city::VARCHAR), ('state', state::VARCHAR), ('zip_code', zip_code::VARCHAR)) AS c(name, value)
    UNION ALL
    SELECT 'doctor_snapshots' AS table_name, snapshot_date, n, c.name, c.value
    FROM (SELECT *, row_number() OVER () AS n FROM doctor_snapshots), LATERAL (VALUES ('first_name', first_name::VARCHAR), ('last_name', last_name::VARCHAR), ('email_address', email_address::VARCHAR), ('city', city::VARCHAR), ('state', state::VARCHAR), ('zip', zip::VARCHAR)) AS c(name, value)
    UNION ALL
    SELECT 'clinic_sites' AS table_name, snapshot_date, n, c.name, c.value
    FROM (SELECT *, row_number() OVER () AS n FROM clinic_sites), LATERAL (VALUES ('clinic_name', clinic_name::VARCHAR), ('city', city::VARCHAR), ('state', state::VARCHAR), ('zip', zip::VARCHAR)) AS c(name, value)
    UNION ALL
    SELECT 'procedure_catalog' AS table_name, snapshot_date, n, c.name, c.value
    FROM (SELECT *, row_number() OVER () AS n FROM procedure_catalog), LATERAL (VALUES ('procedure_name', procedure_name::VARCHAR), ('procedure_desc', procedure_desc::VARCHAR), ('charge', charge::VARCHAR)) AS c(name, value)
), pairs AS (
    SELECT a.table_name, a.snapshot_date, a.name AS decider, b.name AS dependent, a.value AS x, b.value AS y
    FROM cells a JOIN cells b ON a.table_name = b.table_name AND a.n = b.n AND a.name <> b.name
), together AS (
    SELECT table_name, snapshot_date, decider, dependent, x, y, count(*) AS n
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), by_value AS (
    SELECT table_name, snapshot_date, decider, dependent, x, sum(n) AS n, max(n) AS most FROM together GROUP BY ALL
), found AS (
    SELECT table_name, snapshot_date, decider, dependent, sum(n) AS rows, sum(n) FILTER (n > 1) AS repeated, sum(n - most) AS contradictions
    FROM by_value GROUP BY ALL
)
SELECT p.*, coalesce(rows, 0) AS rows, coalesce(repeated, 0) AS repeated, coalesce(contradictions, 0) AS contradictions
FROM (SELECT DISTINCT table_name, snapshot_date, decider, dependent FROM pairs) p LEFT JOIN found USING (table_name, snapshot_date, decider, dependent)
