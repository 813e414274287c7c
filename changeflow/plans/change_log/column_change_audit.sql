SELECT log_seq, order_id, epoch_ms(ts_ms) AS changed_at, column_name,
       if(column_name = 'created_at', split_part(was, '.', 1), was) AS old_value,
       if(column_name = 'created_at', split_part(became, '.', 1), became) AS new_value
FROM (
    SELECT *,
           unnest(['user_id', 'product_id', 'quantity', 'price', 'total_amount', 'status',
                   'payment_method', 'created_at']) AS column_name,
           unnest([old.user_id::TEXT, old.product_id::TEXT, old.quantity::TEXT, old.price::TEXT,
                   old.total_amount::TEXT, old.status, old.payment_method, old.created_at::TEXT])
               AS was,
           unnest([new.user_id::TEXT, new.product_id::TEXT, new.quantity::TEXT, new.price::TEXT,
                   new.total_amount::TEXT, new.status, new.payment_method, new.created_at::TEXT])
               AS became
    FROM (@order_events)
    WHERE op = 'u'
)
WHERE was IS DISTINCT FROM became
