WITH last_events AS (
    SELECT * FROM (@order_events)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_seq DESC) = 1
)
SELECT new.* FROM last_events WHERE op <> 'd'
UNION ALL
SELECT * FROM base_orders ANTI JOIN last_events USING (order_id)
