-- check_monotonic: odometer readings below the previous reading of the same vehicle.
WITH
-- include: _maintenance_parsed
,
ordered AS (
    SELECT maintenance_id, odometer_km,
        lag(odometer_km) OVER (PARTITION BY vehicle_id ORDER BY started_at, maintenance_id) AS prev_km
    FROM maintenance_parsed
    WHERE vehicle_id IS NOT NULL AND started_at IS NOT NULL AND odometer_km IS NOT NULL
)
SELECT 'business.odometer_sequence' AS check_id, 'error' AS severity, 'maintenance_log' AS table_name,
    'odometer_km' AS column_name, 'odometer_decrease' AS issue_type,
    CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(maintenance_id AS VARCHAR) ORDER BY maintenance_id)[1:5] AS sample_keys
FROM ordered WHERE odometer_km < prev_km HAVING count(*) > 0
