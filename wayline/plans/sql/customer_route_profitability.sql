-- customer_route_profitability: customer x route over financially complete deliveries.
WITH
-- include: _delivery_base
SELECT customer_id, route_id, CAST(count(*) AS BIGINT) AS deliveries_count,
    CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_net_revenue,
    CAST(sum(total_delivery_cost) AS DECIMAL(38,2)) AS total_delivery_cost,
    CAST(sum(delivery_profit) AS DECIMAL(38,2)) AS total_delivery_profit,
    CAST(sum(delivery_profit) AS DOUBLE) / nullif(CAST(sum(net_revenue) AS DOUBLE), 0) AS group_margin_pct,
    CAST(count(*) FILTER (WHERE is_loss_making) AS BIGINT) AS loss_making_deliveries,
    CAST(-sum(least(delivery_profit, 0)) AS DECIMAL(38,2)) AS loss_amount
FROM delivery_marts
WHERE financial_data_complete
GROUP BY customer_id, route_id
