-- Shared common table expressions: the vehicle_reliability mart rows.
trips AS (
    SELECT vehicle_id, date_trunc('month', local_departure_date) AS calendar_month,
        count(*) AS deliveries_count,
        count(*) FILTER (WHERE delivery_status = 'delivered') AS delivered_count,
        sum(distance_actual_km) FILTER (WHERE delivery_status = 'delivered' AND distance_actual_km > 0) AS actual_distance_km,
        sum(delivery_cycle_hours) FILTER (WHERE delivery_status = 'delivered' AND delivery_cycle_hours > 0) AS trip_hours,
        sum(breakdown_event_count) AS breakdown_count,
        count(*) FILTER (WHERE breakdown_event_count > 0) AS breakdown_deliveries,
        avg(capacity_utilization) AS average_capacity_utilization,
        count(*) FILTER (WHERE delivery_status = 'delivered' AND NOT is_on_time) AS late_count
    FROM performance_marts GROUP BY ALL
), services AS (
    SELECT vehicle_id, date_trunc('month', CAST(started_at + INTERVAL 3 HOUR AS DATE)) AS calendar_month,
        count(*) AS maintenance_events,
        count(*) FILTER (WHERE maintenance_type = 'scheduled') AS scheduled_maintenance_events,
        count(*) FILTER (WHERE maintenance_type = 'repair') AS repair_events,
        sum(cost_amount) AS maintenance_cost, sum(downtime_hours) AS downtime_hours
    FROM unique_visits WHERE vehicle_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
), combined AS (
    SELECT coalesce(t.vehicle_id, s.vehicle_id) AS vehicle_id,
        CAST(coalesce(t.calendar_month, s.calendar_month) AS DATE) AS calendar_month,
        CAST(coalesce(t.deliveries_count, 0) AS BIGINT) AS deliveries_count,
        CAST(coalesce(t.delivered_count, 0) AS BIGINT) AS delivered_count,
        CAST(t.actual_distance_km AS DECIMAL(20,2)) AS actual_distance_km, t.trip_hours,
        CAST(coalesce(t.breakdown_count, 0) AS BIGINT) AS breakdown_count,
        CAST(coalesce(t.breakdown_deliveries, 0) AS BIGINT) AS breakdown_deliveries,
        CAST(coalesce(s.maintenance_events, 0) AS BIGINT) AS maintenance_events,
        CAST(coalesce(s.scheduled_maintenance_events, 0) AS BIGINT) AS scheduled_maintenance_events,
        CAST(coalesce(s.repair_events, 0) AS BIGINT) AS repair_events,
        CAST(s.maintenance_cost AS DECIMAL(24,2)) AS maintenance_cost,
        CAST(s.downtime_hours AS DECIMAL(20,2)) AS downtime_hours,
        t.average_capacity_utilization,
        CAST(t.late_count AS DOUBLE) / nullif(t.delivered_count, 0) AS late_delivery_rate
    FROM trips t FULL OUTER JOIN services s ON t.vehicle_id = s.vehicle_id AND t.calendar_month = s.calendar_month
),
vehicle_reliability_rows AS (
SELECT *,
    CAST(breakdown_count AS DOUBLE) / nullif(CAST(actual_distance_km AS DOUBLE), 0) * 10000 AS breakdowns_per_10k_km,
    CAST(breakdown_count AS DOUBLE) / nullif(trip_hours, 0) * 1000 AS breakdowns_per_1000_trip_hours
FROM combined
)
