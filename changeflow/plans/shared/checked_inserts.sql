-- Insert requests with their defaults, their total and the rules that they break.
WITH completed AS (
    SELECT request_id,
           if(list_contains(named_columns, 'order_id'), order_id, NULL) AS order_id,
           if(list_contains(named_columns, 'user_id'), user_id, NULL) AS user_id,
           if(list_contains(named_columns, 'product_id'), product_id, NULL) AS product_id,
           if(list_contains(named_columns, 'quantity'), quantity, 1) AS quantity,
           if(list_contains(named_columns, 'price'), price, NULL) AS price,
           if(list_contains(named_columns, 'status'), status, 'pending') AS status,
           if(list_contains(named_columns, 'payment_method'), payment_method, NULL)
               AS payment_method,
           if(list_contains(named_columns, 'created_at'), created_at, requested_at) AS created_at,
           if(list_contains(named_columns, 'updated_at'), updated_at, requested_at) AS updated_at
    FROM order_inserts
)
SELECT *,
       quantity * CAST(price AS DECIMAL(27, 2)) AS total_amount,
       list_filter([
           if(user_id IS NULL, 'null_user_id', NULL),
           if(product_id IS NULL, 'null_product_id', NULL),
           if(price IS NULL, 'null_price', NULL),
           if(status NOT IN (@statuses), 'bad_status', NULL),
           if(length(payment_method) > 50, 'long_payment_method', NULL),
           if(abs(price) >= 100000000, 'price_range', NULL),
           if(abs(total_amount) >= 10000000000, 'total_range', NULL),
           if(order_id IN (SELECT order_id FROM source_orders), 'key_exists', NULL),
           if(order_id IS NOT NULL AND request_id > min(request_id) OVER (PARTITION BY order_id),
              'key_repeated', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM completed
