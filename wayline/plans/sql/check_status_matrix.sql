-- check_status_matrix: delivery rows whose (order status, delivery status) pair is not allowed.
WITH bad AS (
    SELECT d.delivery_id FROM deliveries d
    LEFT JOIN (SELECT DISTINCT order_id, order_status FROM transport_orders) o ON d.order_id = o.order_id
    WHERE coalesce((o.order_status, d.delivery_status) NOT IN (
        ('assigned', 'planned'), ('assigned', 'in_transit'), ('completed', 'delivered'),
        ('completed', 'failed'), ('cancelled', 'cancelled')), true)
        OR o.order_status IS NULL OR d.delivery_status IS NULL
)
SELECT 'business.status_matrix' AS check_id, 'critical' AS severity, 'deliveries' AS table_name,
    'delivery_status' AS column_name, 'invalid_status_pair' AS issue_type,
    CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(delivery_id AS VARCHAR) ORDER BY delivery_id)[1:5] AS sample_keys
FROM bad HAVING count(*) > 0
