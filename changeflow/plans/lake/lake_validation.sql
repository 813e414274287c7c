SELECT *, concat_ws(',',
    if(order_id IS NULL OR user_id IS NULL OR product_id IS NULL OR price IS NULL,
       'missing_required', NULL),
    if(status NOT IN (@statuses), 'bad_status', NULL),
    if(length(payment_method) > 50, 'long_payment_method', NULL),
    if(abs(total_amount - quantity * price) > 0.005
       OR (total_amount IS NULL) <> (quantity * price IS NULL), 'total_mismatch', NULL),
    if(updated_at < created_at, 'time_reversed', NULL)
) AS reasons
FROM (@lake)
WHERE reasons <> ''
