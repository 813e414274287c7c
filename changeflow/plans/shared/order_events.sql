-- The events of the orders table, each once. `old` and `new` are the images under the envelope's
-- key; a missing image has null fields.
SELECT DISTINCT *,
       {'order_id': order_id, 'user_id': before_row.user_id, 'product_id': before_row.product_id,
        'quantity': before_row.quantity, 'price': before_row.price,
        'total_amount': before_row.total_amount, 'status': before_row.status,
        'payment_method': before_row.payment_method, 'created_at': before_row.created_at,
        'updated_at': before_row.updated_at} AS old,
       {'order_id': order_id, 'user_id': after_row.user_id, 'product_id': after_row.product_id,
        'quantity': after_row.quantity, 'price': after_row.price,
        'total_amount': after_row.total_amount, 'status': after_row.status,
        'payment_method': after_row.payment_method, 'created_at': after_row.created_at,
        'updated_at': after_row.updated_at} AS new
FROM change_envelopes
WHERE source_db = 'ecommerce' AND source_table = 'orders' AND op IN ('r', 'c', 'u', 'd')
