-- Shared common table expressions: the customer_monthly mart rows.
order_rows AS (
    SELECT o.customer_id, o.priority,
        date_trunc('month', CAST(o.requested_pickup_at + INTERVAL 3 HOUR AS DATE)) AS calendar_month,
        m.delivery_id IS NOT NULL AS has_delivery, m.delivery_status,
        CASE WHEN m.vehicle_found THEN m.is_on_time END AS is_on_time,
        CASE WHEN m.vehicle_found THEN m.delay_minutes END AS delay_minutes,
        CASE WHEN m.vehicle_found THEN m.breakdown_event_count END AS breakdown_event_count,
        CASE WHEN m.vehicle_found THEN m.loading_delay_minutes END AS loading_delay_minutes,
        m.financial_data_complete, m.net_revenue, m.total_delivery_cost, m.delivery_profit, m.is_loss_making
    FROM transport_orders o LEFT JOIN delivery_marts m ON m.order_id = o.order_id
),
customer_monthly_rows AS (
SELECT customer_id, CAST(calendar_month AS DATE) AS calendar_month,
    CAST(count(*) AS BIGINT) AS orders_count,
    CAST(count(*) FILTER (WHERE has_delivery) AS BIGINT) AS deliveries_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'delivered') AS BIGINT) AS delivered_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'failed') AS BIGINT) AS failed_count,
    CAST(count(*) FILTER (WHERE delivery_status = 'cancelled') AS BIGINT) AS cancelled_count,
    CAST(count(*) FILTER (WHERE is_on_time) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE delivery_status = 'delivered'), 0) AS on_time_delivery_rate,
    quantile_cont(delay_minutes, 0.5) FILTER (WHERE delivery_status = 'delivered' AND delay_minutes > 0) AS median_delay_minutes,
    CAST(sum(net_revenue) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS total_net_revenue,
    CAST(sum(total_delivery_cost) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS total_delivery_cost,
    CAST(sum(delivery_profit) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS total_delivery_profit,
    CAST(sum(delivery_profit) FILTER (WHERE financial_data_complete) AS DOUBLE)
        / nullif(CAST(sum(net_revenue) FILTER (WHERE financial_data_complete) AS DOUBLE), 0) AS group_margin_pct,
    CAST(count(*) FILTER (WHERE is_loss_making) AS BIGINT) AS loss_making_deliveries,
    CAST(sum(greatest(-delivery_profit, 0)) FILTER (WHERE financial_data_complete) AS DECIMAL(28,2)) AS loss_amount,
    CAST(count(*) FILTER (WHERE priority = 'express') AS DOUBLE) / count(*) AS express_order_share,
    CAST(count(*) FILTER (WHERE breakdown_event_count > 0) AS BIGINT) AS breakdown_delivery_count,
    CAST(count(*) FILTER (WHERE loading_delay_minutes > 0) AS BIGINT) AS loading_delay_delivery_count
FROM order_rows
GROUP BY customer_id, calendar_month
)
