WITH moments (as_of) AS (VALUES (TIMESTAMP '2025-06-15 00:00:00')),
compared AS (
    SELECT coalesce(s.order_id, r.order_id) AS order_id,
           CASE WHEN r.order_id IS NULL THEN 'missing'
                WHEN s.order_id IS NULL THEN 'extra'
                ELSE 'different' END AS problem,
           if(problem <> 'different', NULL, concat_ws(',',
               if(s.user_id IS DISTINCT FROM r.user_id, 'user_id', NULL),
               if(s.product_id IS DISTINCT FROM r.product_id, 'product_id', NULL),
               if(s.quantity IS DISTINCT FROM r.quantity, 'quantity', NULL),
               if(s.price IS DISTINCT FROM r.price, 'price', NULL),
               if(s.total_amount IS DISTINCT FROM r.total_amount, 'total_amount', NULL),
               if(s.status IS DISTINCT FROM r.status, 'status', NULL),
               if(s.payment_method IS DISTINCT FROM r.payment_method, 'payment_method', NULL),
               if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
               if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL)
           )) AS differing_columns
    FROM source_orders s FULL JOIN (@orders_at_moments) r ON s.order_id = r.order_id
)
SELECT * FROM compared WHERE differing_columns IS DISTINCT FROM ''
