SELECT request_id,
       (SELECT coalesce(max(order_id), 0) FROM source_orders)
           + row_number() OVER (ORDER BY request_id) AS order_id
FROM (SELECT request_id FROM (@checked_inserts) WHERE order_id IS NULL)
