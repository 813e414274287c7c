SELECT * FROM (
    SELECT f.order_id, f.created_at,
           f.time_key AS old_time_key,
           if(has_date, f.time_key,
              (SELECT min(date_key) FROM dim_date d WHERE d.full_date = f.created_at::DATE))
               AS new_time_key,
           f.payment_method_key AS old_payment_method_key,
           if(has_method, f.payment_method_key,
              (SELECT min(p.payment_method_key) FROM dim_payment_method p
               WHERE p.method_name = latest.payment_method)) AS new_payment_method_key
    FROM (@named_facts) f
    LEFT JOIN (@latest_orders) latest ON latest.order_id = f.order_id
)
WHERE old_time_key IS DISTINCT FROM new_time_key
   OR old_payment_method_key IS DISTINCT FROM new_payment_method_key
