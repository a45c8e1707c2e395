-- check_interval_conflict: every (visit, trip) pair on one vehicle whose intervals overlap strictly.
WITH
-- include: _delivery_base
,
-- include: _maintenance_parsed
,
-- include: _findings
,
visits AS (
    SELECT maintenance_id, vehicle_id, started_at AS v_start, coalesce(completed_at, started_at) AS v_end
    FROM unique_visits WHERE vehicle_id IS NOT NULL AND started_at IS NOT NULL
),
pairs AS (
    SELECT v.maintenance_id FROM visits v JOIN trips t
        ON v.vehicle_id = t.vehicle_id AND t.t_start < v.v_end AND t.t_end > v.v_start
)
SELECT 'business.maintenance_delivery_overlap' AS check_id, 'error' AS severity,
    'maintenance_log' AS table_name, 'started_at' AS column_name,
    'maintenance_delivery_overlap' AS issue_type, CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(maintenance_id AS VARCHAR) ORDER BY maintenance_id)[1:5] AS sample_keys
FROM pairs HAVING count(*) > 0
