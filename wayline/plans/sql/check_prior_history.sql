-- check_prior_history: vehicles without a completed service before the first requested pickup.
WITH
-- include: _maintenance_parsed
,
period AS (SELECT min(requested_pickup_at) AS start_at FROM transport_orders),
lacking AS (
    SELECT DISTINCT v.vehicle_id FROM vehicles v, period p
    WHERE p.start_at IS NOT NULL AND v.vehicle_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM maintenance_parsed m
        WHERE m.vehicle_id = v.vehicle_id AND m.maintenance_status = 'completed'
          AND m.completed_at < p.start_at)
)
SELECT 'business.preperiod_maintenance' AS check_id, 'error' AS severity,
    'maintenance_log' AS table_name, 'completed_at' AS column_name,
    'missing_preperiod_maintenance' AS issue_type, CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(vehicle_id AS VARCHAR) ORDER BY vehicle_id)[1:5] AS sample_keys
FROM lacking HAVING count(*) > 0
