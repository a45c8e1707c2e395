-- check_event_window: route events outside their cleaned delivery's trip window.
WITH
-- include: _delivery_base
,
bad AS (
    SELECT e.event_id FROM route_events e JOIN clean_deliveries d ON e.delivery_id = d.delivery_id
    WHERE e.event_at < d.planned_departure_at
       OR coalesce(e.event_end_at, e.event_at)
          > coalesce(d.actual_delivery_at, d.actual_departure_at + INTERVAL 12 HOUR)
)
SELECT 'business.event_window' AS check_id, 'error' AS severity, 'route_events' AS table_name,
    'event_at' AS column_name, 'event_outside_delivery' AS issue_type,
    CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(event_id AS VARCHAR) ORDER BY event_id)[1:5] AS sample_keys
FROM bad HAVING count(*) > 0
