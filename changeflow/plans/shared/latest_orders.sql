-- The latest lake row of each order.
SELECT * FROM (@lake)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
             quantity DESC NULLS LAST, price DESC NULLS LAST, total_amount DESC NULLS LAST,
             status DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST
) = 1
