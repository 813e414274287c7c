WITH first_events AS (
    SELECT * FROM (@order_events)
    WHERE op <> 'r' AND epoch_ms(ts_ms) >= '2025-06-13' AND epoch_ms(ts_ms) < '2025-06-15'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_seq) = 1
)
SELECT old.* FROM first_events WHERE op <> 'c'
UNION ALL
SELECT * FROM source_orders ANTI JOIN first_events USING (order_id)
