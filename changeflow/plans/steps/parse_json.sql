SELECT record_partition, record_offset,
       body ->> 'order_id' AS order_id,
       body ->> 'user_id' AS user_id,
       body ->> 'product_id' AS product_id,
       body ->> 'quantity' AS quantity,
       body ->> 'price' AS price,
       body ->> 'total_amount' AS total_amount,
       status,
       payment_method,
       body ->> 'created_at' AS created_at,
       body ->> 'updated_at' AS updated_at
FROM (@order_records)
