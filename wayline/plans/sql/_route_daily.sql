-- Shared common table expression: the route_daily mart rows.
route_daily_rows AS (
SELECT route_id, local_departure_date AS calendar_date,
    CAST(count(*) AS BIGINT) AS deliveries_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'delivered') AS BIGINT) AS delivered_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'failed') AS BIGINT) AS failed_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'cancelled') AS BIGINT) AS cancelled_count,
    CAST(count(*) FILTER (WHERE is_on_time) AS BIGINT) AS on_time_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'delivered' AND NOT is_on_time) AS BIGINT) AS late_count,
    CAST(count(*) FILTER (WHERE is_on_time) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE delivery_status = 'delivered'), 0) AS on_time_delivery_rate,
    quantile_cont(delay_minutes, 0.5) FILTER (WHERE delivery_status = 'delivered' AND delay_minutes > 0) AS median_delay_minutes,
    quantile_cont(delay_minutes, 0.9) FILTER (WHERE delivery_status = 'delivered' AND delay_minutes > 0) AS p90_delay_minutes,
    CAST(sum(net_revenue) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS total_net_revenue,
    CAST(sum(total_delivery_cost) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS total_delivery_cost,
    CAST(sum(delivery_profit) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS total_delivery_profit,
    CAST(sum(delivery_profit) FILTER (WHERE financial_data_complete) AS DOUBLE)
        / nullif(CAST(sum(net_revenue) FILTER (WHERE financial_data_complete) AS DOUBLE), 0) AS group_margin_pct,
    CAST(count(*) FILTER (WHERE is_loss_making) AS BIGINT) AS loss_making_deliveries,
    CAST(sum(greatest(-delivery_profit, 0)) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS loss_amount,
    CAST(count(*) FILTER (WHERE breakdown_event_count > 0) AS BIGINT) AS breakdown_deliveries,
    CAST(count(*) FILTER (WHERE loading_delay_minutes > 0) AS BIGINT) AS loading_delay_deliveries
FROM performance_marts
GROUP BY route_id, local_departure_date
)
