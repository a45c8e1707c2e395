-- event_type_costs: per event type over route events counted once per event_id.
WITH
-- include: _delivery_base
SELECT event_type, CAST(count(*) AS BIGINT) AS event_count,
    CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries_count,
    CAST(sum(extra_cost) AS DECIMAL(38,2)) AS extra_cost,
    quantile_cont(CAST(delay_minutes AS DOUBLE), 0.5) AS median_event_delay_minutes,
    quantile_cont(CAST(delay_minutes AS DOUBLE), 0.9) AS p90_event_delay_minutes
FROM unique_events
GROUP BY event_type
