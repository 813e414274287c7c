WITH orders AS (
    SELECT DISTINCT order_id, created_at, payment_method, total_amount
    FROM (@order_records)
    WHERE op = 'c' AND order_id IS NOT NULL AND created_at IS NOT NULL
), windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM orders
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, payment_method,
       count(*) AS order_count, coalesce(sum(total_amount), 0) AS amount
FROM windowed
GROUP BY window_start, payment_method
