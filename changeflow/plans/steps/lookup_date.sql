SELECT order_id, CAST(created_at AS DATE) AS lookup_value, date_key AS time_key
FROM (@lake) LEFT JOIN dim_date ON full_date = CAST(created_at AS DATE)
