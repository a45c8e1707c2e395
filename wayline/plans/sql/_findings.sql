-- Shared common table expressions: cleaned deliveries and trip intervals for
-- the row-set quality rules (an open trip ends 12 hours after departure).
trips AS (
    SELECT delivery_id, vehicle_id, driver_id, actual_departure_at AS t_start,
        coalesce(actual_delivery_at, actual_departure_at + INTERVAL 12 HOUR) AS t_end
    FROM clean_deliveries WHERE actual_departure_at IS NOT NULL
)
