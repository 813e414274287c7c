WITH purchases AS (
    SELECT DISTINCT user_id, order_id, created_at
    FROM (@lake)
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL
), paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
    FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM paused
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS last_order_at,
       count(*) AS purchase_count
FROM numbered
GROUP BY user_id, session_no
