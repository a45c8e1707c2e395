-- check_resource_overlap: brute force over all earlier trips of the same vehicle or driver.
WITH
-- include: _delivery_base
,
-- include: _findings
,
by_resource AS (
    SELECT 'vehicle' AS resource, vehicle_id AS resource_id, delivery_id, t_start, t_end FROM trips
    WHERE vehicle_id IS NOT NULL
    UNION ALL
    SELECT 'driver', driver_id, delivery_id, t_start, t_end FROM trips WHERE driver_id IS NOT NULL
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY resource, resource_id ORDER BY t_start, t_end, delivery_id) AS pos
    FROM by_resource
),
earlier AS (
    SELECT a.resource, a.resource_id, a.delivery_id, a.t_start, b.delivery_id AS b_id, b.t_end AS b_end, b.pos AS b_pos
    FROM positioned a JOIN positioned b
        ON a.resource = b.resource AND a.resource_id = b.resource_id AND b.pos < a.pos
),
latest AS (
    SELECT *, max(b_end) OVER (PARTITION BY resource, delivery_id) AS latest_end FROM earlier
)
SELECT resource, CAST(resource_id AS BIGINT) AS resource_id, delivery_id,
    arg_min(b_id, b_pos) AS blocking_delivery_id, 'warning' AS severity
FROM latest
WHERE b_end = latest_end AND t_start < latest_end
GROUP BY resource, resource_id, delivery_id
