SELECT user_id AS user_key,
       min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       count(*) AS order_count,
       coalesce(sum(total_amount) FILTER (status IS DISTINCT FROM 'cancelled'), 0) AS spend,
       first(payment_method ORDER BY uses DESC, payment_method) AS usual_method
FROM (
    SELECT *, count(payment_method) OVER (PARTITION BY user_id, payment_method) AS uses
    FROM (@latest_orders)
)
WHERE user_id IS NOT NULL
GROUP BY user_id
