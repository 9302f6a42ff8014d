WITH versions AS (
    SELECT DISTINCT visit_id, recorded_at, clinic_id, strftime(visit_ts, '%Y%m')::INT AS visit_month, charge, is_void,
        strftime(recorded_at, '%Y%m')::INT AS posted_month
    FROM visit_records
), ordered AS (
    SELECT *, lag(clinic_id) OVER w AS old_clinic, lag(visit_month) OVER w AS old_month, lag(charge) OVER w AS old_charge,
        lag(is_void) OVER w AS old_void
    FROM versions WINDOW w AS (PARTITION BY visit_id ORDER BY recorded_at)
), postings AS (
    SELECT posted_month, clinic_id, visit_month, charge, old_void IS NULL AS is_new FROM ordered WHERE NOT is_void
    UNION ALL
    SELECT posted_month, old_clinic, old_month, -old_charge, false FROM ordered WHERE NOT old_void
)
SELECT posted_month, clinic_id, visit_month, count(*) AS postings,
    coalesce(sum(charge) FILTER (is_new), 0) AS new_charge, coalesce(sum(charge) FILTER (NOT is_new), 0) AS adjustment
FROM postings GROUP BY ALL
