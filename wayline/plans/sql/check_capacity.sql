-- check_capacity: cargo weight against vehicle capacity per delivery row.
WITH loads AS (
    SELECT d.delivery_id, o.cargo_weight_kg AS w, v.capacity_kg AS cap
    FROM deliveries d
    JOIN (SELECT DISTINCT ON (order_id) order_id, cargo_weight_kg FROM transport_orders) o ON d.order_id = o.order_id
    JOIN (SELECT DISTINCT ON (vehicle_id) vehicle_id, capacity_kg FROM vehicles) v ON d.vehicle_id = v.vehicle_id
    WHERE v.capacity_kg > 0
),
flagged AS (
    SELECT delivery_id, CASE WHEN w > cap * 1.05 THEN 'artificial_overload'
        WHEN w > cap THEN 'operational_overload' END AS kind
    FROM loads
)
SELECT 'business.' || kind AS check_id,
    CASE kind WHEN 'artificial_overload' THEN 'error' ELSE 'warning' END AS severity,
    'deliveries' AS table_name, 'cargo_weight_kg' AS column_name, kind AS issue_type,
    CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(delivery_id AS VARCHAR) ORDER BY delivery_id)[1:5] AS sample_keys
FROM flagged WHERE kind IS NOT NULL GROUP BY kind
