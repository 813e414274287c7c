SELECT order_id, created_at, CAST(created_at AS DATE) AS order_date FROM (@lake)
