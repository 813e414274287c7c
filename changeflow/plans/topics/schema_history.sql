SELECT topic, field_name,
       count(*) AS record_count,
       min(record_ts) AS first_seen,
       max(record_ts) AS last_seen,
       topic = 'ecommerce.ecommerce.orders' AND field_name IN (
           'order_id', 'user_id', 'product_id', 'quantity', 'price', 'total_amount', 'status',
           'payment_method', 'created_at', 'updated_at'
       ) AS declared
FROM (SELECT topic, record_ts, unnest(list_distinct(json_keys(body))) AS field_name FROM (@changes))
GROUP BY topic, field_name
