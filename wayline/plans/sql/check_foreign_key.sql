-- check_foreign_key: non-NULL child keys that match no parent row, for the seven references.
WITH
-- include: _maintenance_parsed
,
orphans AS (
    SELECT 'integrity.fk.transport_orders.customer_id' AS check_id, 'transport_orders' AS table_name, 'customer_id' AS column_name, c.order_id AS k
    FROM transport_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_accounts p WHERE p.customer_id = c.customer_id)
    UNION ALL
    SELECT 'integrity.fk.transport_orders.route_id' AS check_id, 'transport_orders' AS table_name, 'route_id' AS column_name, c.order_id AS k
    FROM transport_orders c WHERE c.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes p WHERE p.route_id = c.route_id)
    UNION ALL
    SELECT 'integrity.fk.deliveries.order_id' AS check_id, 'deliveries' AS table_name, 'order_id' AS column_name, c.delivery_id AS k
    FROM deliveries c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transport_orders p WHERE p.order_id = c.order_id)
    UNION ALL
    SELECT 'integrity.fk.deliveries.driver_id' AS check_id, 'deliveries' AS table_name, 'driver_id' AS column_name, c.delivery_id AS k
    FROM deliveries c WHERE c.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driver_id = c.driver_id)
    UNION ALL
    SELECT 'integrity.fk.deliveries.vehicle_id' AS check_id, 'deliveries' AS table_name, 'vehicle_id' AS column_name, c.delivery_id AS k
    FROM deliveries c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
    UNION ALL
    SELECT 'integrity.fk.route_events.delivery_id' AS check_id, 'route_events' AS table_name, 'delivery_id' AS column_name, c.event_id AS k
    FROM route_events c WHERE c.delivery_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deliveries p WHERE p.delivery_id = c.delivery_id)
    UNION ALL
    SELECT 'integrity.fk.maintenance_log.vehicle_id' AS check_id, 'maintenance_log' AS table_name, 'vehicle_id' AS column_name, c.maintenance_id AS k
    FROM maintenance_parsed c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
)
SELECT check_id, 'error' AS severity, table_name, column_name, 'broken_foreign_key' AS issue_type,
    CAST(count(*) AS BIGINT) AS failed_count,
    list(CAST(k AS VARCHAR) ORDER BY k)[1:5] AS sample_keys
FROM orphans GROUP BY check_id, table_name, column_name
