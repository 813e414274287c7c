-- Every fact row with the dimension members that its keys name.
SELECT f.*, full_date, status_name, method_name,
       d.date_key IS NOT NULL AS has_date,
       s.status_key IS NOT NULL AS has_status,
       p.payment_method_key IS NOT NULL AS has_method
FROM (@facts) f
LEFT JOIN dim_date d ON d.date_key = f.time_key
LEFT JOIN dim_order_status s ON s.status_key = f.status_key
LEFT JOIN dim_payment_method p ON p.payment_method_key = f.payment_method_key
