SELECT *,
       date_diff('second', created_at, shipped_at) AS seconds_to_ship,
       date_diff('second', created_at, delivered_at) AS seconds_to_deliver
FROM (
    SELECT order_id,
           min(created_at) AS created_at,
           min(updated_at) FILTER (status = 'pending') AS pending_at,
           min(updated_at) FILTER (status = 'processing') AS processing_at,
           min(updated_at) FILTER (status = 'shipped') AS shipped_at,
           min(updated_at) FILTER (status = 'delivered') AS delivered_at,
           min(updated_at) FILTER (status = 'cancelled') AS cancelled_at
    FROM (@lake)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
