-- Shared common table expressions: cleaned deliveries joined to their order,
-- vehicle and route-event totals, with every column of both delivery marts.
ranked_deliveries AS (
    SELECT DISTINCT *,
        CASE delivery_status WHEN 'planned' THEN 1 WHEN 'in_transit' THEN 2
            WHEN 'delivered' THEN 3 WHEN 'failed' THEN 3 WHEN 'cancelled' THEN 3 ELSE 0 END AS status_rank
    FROM deliveries
),
top_status AS (
    SELECT * FROM ranked_deliveries
    QUALIFY status_rank = max(status_rank) OVER (PARTITION BY delivery_id)
),
clean_deliveries AS (
    SELECT * EXCLUDE (status_rank) FROM top_status
    QUALIFY count(*) OVER (PARTITION BY delivery_id) = 1
),
unique_events AS (
    SELECT * FROM route_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1
),
event_totals AS (
    SELECT delivery_id,
        count(*) AS event_count,
        sum(delay_minutes) AS event_delay_minutes,
        sum(CASE WHEN event_type = 'loading_delay' THEN delay_minutes ELSE 0 END) AS loading_delay_minutes,
        sum(CASE WHEN event_type = 'unloading_delay' THEN delay_minutes ELSE 0 END) AS unloading_delay_minutes,
        sum(CASE WHEN event_type = 'traffic' THEN delay_minutes ELSE 0 END) AS traffic_delay_minutes,
        sum(CASE WHEN event_type = 'weather' THEN delay_minutes ELSE 0 END) AS weather_delay_minutes,
        count(*) FILTER (WHERE event_type = 'breakdown') AS breakdown_event_count,
        count(*) FILTER (WHERE event_type = 'route_deviation') AS route_deviation_event_count,
        CASE WHEN count(extra_cost) = count(*) THEN sum(extra_cost) END AS event_extra_cost
    FROM unique_events GROUP BY delivery_id
),
joined_base AS (
    SELECT d.*, o.customer_id, o.route_id, o.created_at, o.requested_pickup_at,
        o.promised_delivery_at, o.cargo_type, o.cargo_weight_kg, o.distance_planned_km,
        o.quoted_revenue, o.priority, v.capacity_kg, v.vehicle_id IS NOT NULL AS vehicle_found,
        coalesce(e.event_count, 0) AS event_count,
        coalesce(e.event_delay_minutes, 0) AS event_delay_minutes,
        coalesce(e.loading_delay_minutes, 0) AS loading_delay_minutes,
        coalesce(e.unloading_delay_minutes, 0) AS unloading_delay_minutes,
        coalesce(e.traffic_delay_minutes, 0) AS traffic_delay_minutes,
        coalesce(e.weather_delay_minutes, 0) AS weather_delay_minutes,
        coalesce(e.breakdown_event_count, 0) AS breakdown_event_count,
        coalesce(e.route_deviation_event_count, 0) AS route_deviation_event_count,
        CASE WHEN e.delivery_id IS NULL THEN 0 ELSE e.event_extra_cost END AS event_extra_cost
    FROM clean_deliveries d
    JOIN transport_orders o ON o.order_id = d.order_id
    LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
    LEFT JOIN event_totals e ON e.delivery_id = d.delivery_id
),
money_base AS (
    SELECT *,
        CAST(quoted_revenue - penalty_amount AS DECIMAL(18,2)) AS net_revenue,
        (quoted_revenue IS NOT NULL AND penalty_amount IS NOT NULL AND fuel_cost IS NOT NULL
            AND driver_cost IS NOT NULL AND toll_cost IS NOT NULL
            AND maintenance_allocated_cost IS NOT NULL AND other_cost IS NOT NULL
            AND event_extra_cost IS NOT NULL) AS financial_data_complete
    FROM joined_base
),
delivery_base AS (
    SELECT *,
        date_diff('minute', date_trunc('minute', planned_departure_at), date_trunc('minute', actual_departure_at)) AS departure_delay_minutes,
        CASE WHEN delivery_status = 'delivered' THEN
            date_diff('minute', date_trunc('minute', actual_departure_at), date_trunc('minute', actual_delivery_at)) / 60.0 END AS delivery_cycle_hours,
        CASE WHEN delivery_status = 'delivered' AND actual_delivery_at IS NOT NULL THEN
            greatest(date_diff('minute', date_trunc('minute', promised_delivery_at), date_trunc('minute', actual_delivery_at)), 0) END AS delay_minutes,
        CASE WHEN delivery_status = 'delivered' THEN actual_delivery_at <= promised_delivery_at END AS is_on_time,
        CASE WHEN distance_planned_km <> 0 THEN
            CAST(distance_actual_km - distance_planned_km AS DOUBLE) / CAST(distance_planned_km AS DOUBLE) END AS distance_deviation_pct,
        CASE WHEN capacity_kg <> 0 THEN CAST(cargo_weight_kg AS DOUBLE) / CAST(capacity_kg AS DOUBLE) END AS capacity_utilization,
        'RUB' AS currency_code,
        CASE WHEN financial_data_complete THEN CAST(fuel_cost + driver_cost + toll_cost
            + maintenance_allocated_cost + other_cost + event_extra_cost AS DECIMAL(18,2)) END AS total_delivery_cost,
        CASE WHEN financial_data_complete THEN CAST(net_revenue - (fuel_cost + driver_cost + toll_cost
            + maintenance_allocated_cost + other_cost + event_extra_cost) AS DECIMAL(18,2)) END AS delivery_profit
    FROM money_base
),
delivery_marts AS (
    SELECT *,
        CASE WHEN delivery_profit IS NOT NULL AND net_revenue <> 0 THEN
            CAST(delivery_profit AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS margin_pct,
        delivery_profit < 0 AS is_loss_making,
        CAST(planned_departure_at + INTERVAL 3 HOUR AS DATE) AS local_departure_date
    FROM delivery_base
),
performance_marts AS (
    SELECT * FROM delivery_marts WHERE vehicle_found
)
