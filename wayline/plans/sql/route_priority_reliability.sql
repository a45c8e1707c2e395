-- route_priority_reliability: route x priority service levels over the performance mart rows.
WITH
-- include: _delivery_base
SELECT route_id, priority, CAST(count(*) AS BIGINT) AS deliveries_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'delivered') AS BIGINT) AS delivered_count,
    avg(CASE WHEN is_on_time THEN 1.0 ELSE 0.0 END) FILTER (WHERE delivery_status = 'delivered' AND is_on_time IS NOT NULL)
        AS on_time_delivery_rate,
    quantile_cont(CAST(delay_minutes AS DOUBLE), 0.5) FILTER (WHERE delay_minutes > 0) AS median_late_minutes,
    quantile_cont(CAST(delay_minutes AS DOUBLE), 0.9) FILTER (WHERE delay_minutes > 0) AS p90_late_minutes,
    CAST(count(*) FILTER (WHERE loading_delay_minutes > 0) AS BIGINT) AS loading_delay_count,
    CAST(count(*) FILTER (WHERE traffic_delay_minutes > 0) AS BIGINT) AS traffic_count,
    CAST(count(*) FILTER (WHERE weather_delay_minutes > 0) AS BIGINT) AS weather_count,
    CAST(count(*) FILTER (WHERE breakdown_event_count > 0) AS BIGINT) AS breakdown_count
FROM performance_marts
GROUP BY route_id, priority
