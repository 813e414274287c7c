WITH products AS (
    SELECT strftime(created_at, '%Y-%m') AS order_month, product_id,
           coalesce(sum(total_amount), 0) AS revenue,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           count(DISTINCT user_id) AS buyer_count
    FROM source_orders
    WHERE created_at IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
    GROUP BY order_month, product_id
)
SELECT order_month,
       row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id)::INTEGER
           AS product_rank,
       product_id, revenue, units, buyer_count
FROM products
QUALIFY product_rank <= 10
