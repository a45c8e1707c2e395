-- Shared common table expressions: the text maintenance log parsed into types.
maintenance_text AS (
    SELECT *, trim(maintenance_id) AS t_id, trim(vehicle_id) AS t_vehicle,
        trim(started_at) AS t_start, trim(completed_at) AS t_end,
        trim(odometer_km) AS t_odo, trim(cost_amount) AS t_cost, trim(downtime_hours) AS t_down
    FROM maintenance_log
),
maintenance_parsed AS (
    SELECT
        CASE WHEN regexp_full_match(t_id, '[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(t_id, '^[0-9]+') AS BIGINT) END AS maintenance_id,
        CASE WHEN regexp_full_match(t_vehicle, '[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(t_vehicle, '^[0-9]+') AS BIGINT) END AS vehicle_id,
        maintenance_type,
        CASE WHEN regexp_full_match(t_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}:?[0-9]{2})')
            THEN CAST(TRY_CAST(t_start AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS started_at,
        CASE WHEN regexp_full_match(t_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}:?[0-9]{2})')
            THEN CAST(TRY_CAST(t_end AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS completed_at,
        CASE WHEN regexp_full_match(t_odo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_odo AS DECIMAL(12,2)) END AS odometer_km,
        CASE WHEN regexp_full_match(t_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_cost AS DECIMAL(14,2)) END AS cost_amount,
        CASE WHEN regexp_full_match(t_down, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_down AS DECIMAL(10,2)) END AS downtime_hours,
        issue_category, maintenance_status
    FROM maintenance_text
),
unique_visits AS (
    SELECT * FROM maintenance_parsed WHERE maintenance_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY maintenance_id) = 1
    UNION ALL
    SELECT DISTINCT * FROM maintenance_parsed WHERE maintenance_id IS NULL
)
