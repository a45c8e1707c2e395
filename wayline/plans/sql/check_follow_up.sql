-- check_follow_up: breakdowns with no repair of the same vehicle starting at or after them.
WITH
-- include: _delivery_base
,
-- include: _maintenance_parsed
,
bad AS (
    SELECT e.event_id FROM unique_events e JOIN clean_deliveries d ON e.delivery_id = d.delivery_id
    WHERE e.event_type = 'breakdown' AND NOT EXISTS (
        SELECT 1 FROM maintenance_parsed m
        WHERE m.vehicle_id = d.vehicle_id AND m.maintenance_type = 'repair' AND m.started_at >= e.event_at)
)
SELECT 'business.breakdown_repair' AS check_id, 'warning' AS severity, 'route_events' AS table_name,
    'event_type' AS column_name, 'breakdown_without_repair' AS issue_type,
    CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(event_id AS VARCHAR) ORDER BY event_id)[1:5] AS sample_keys
FROM bad HAVING count(*) > 0
