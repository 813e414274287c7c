WITH checked AS (
    SELECT *, nullif(concat_ws(',',
        if(order_id IS NULL AND (body ->> 'order_id') IS NOT NULL, 'order_id', NULL),
        if(user_id IS NULL AND (body ->> 'user_id') IS NOT NULL, 'user_id', NULL),
        if(product_id IS NULL AND (body ->> 'product_id') IS NOT NULL, 'product_id', NULL),
        if(quantity IS NULL AND (body ->> 'quantity') IS NOT NULL, 'quantity', NULL),
        if(price IS NULL AND (body ->> 'price') IS NOT NULL, 'price', NULL),
        if(total_amount IS NULL AND (body ->> 'total_amount') IS NOT NULL, 'total_amount', NULL),
        if(created_at IS NULL AND (body ->> 'created_at') IS NOT NULL, 'created_at', NULL),
        if(updated_at IS NULL AND (body ->> 'updated_at') IS NOT NULL, 'updated_at', NULL)
    ), '') AS bad_fields
    FROM (@order_records)
    WHERE record_value IS NOT NULL
)
SELECT topic, record_partition, record_offset, record_value,
       CASE WHEN body IS NULL THEN 'not_json_object'
            WHEN bad_fields IS NOT NULL THEN 'bad_field'
            WHEN order_id IS NULL THEN 'no_order_id' END AS reason,
       bad_fields
FROM checked
WHERE reason IS NOT NULL
