-- The orders table after the valid update requests.
WITH settings AS (
    SELECT order_id, requested_at, request_id,
           if(list_contains(named_columns, 'quantity'), [quantity], NULL) AS quantity,
           if(list_contains(named_columns, 'price'), [price], NULL) AS price,
           if(list_contains(named_columns, 'status'), [status], NULL) AS status,
           if(list_contains(named_columns, 'payment_method'), [payment_method], NULL) AS method
    FROM order_updates
), steps AS (
    SELECT * FROM settings
    WHERE (price IS NULL OR abs(price[1]) < 100000000)
      AND coalesce(status[1] IN (@statuses), true)
      AND coalesce(length(method[1]) <= 50, true)
    UNION ALL
    SELECT order_id, NULL, NULL, [quantity], [price], [status], [payment_method] FROM source_orders
), states AS (
    SELECT order_id, requested_at, row_number() OVER so_far AS step,
           {'quantity': (last_value(quantity IGNORE NULLS) OVER so_far)[1],
            'price': (last_value(price IGNORE NULLS) OVER so_far)[1],
            'status': (last_value(status IGNORE NULLS) OVER so_far)[1],
            'method': (last_value(method IGNORE NULLS) OVER so_far)[1]} AS state
    FROM steps
    WINDOW so_far AS (PARTITION BY order_id ORDER BY requested_at NULLS FIRST, request_id)
), outcomes AS (
    SELECT order_id, arg_max(state, step) AS state, max(requested_at) FILTER (changed) AS changed_at
    FROM (
        SELECT *, state IS DISTINCT FROM lag(state) OVER in_order AS changed
        FROM states WINDOW in_order AS (PARTITION BY order_id ORDER BY step)
    )
    GROUP BY order_id
)
SELECT order_id, user_id, product_id,
       state.quantity AS quantity,
       CAST(state.price AS DECIMAL(10, 2)) AS price,
       if(changed_at IS NULL, total_amount,
          try_cast(state.quantity * state.price::DECIMAL(27, 2) AS DECIMAL(12, 2))) AS total_amount,
       state.status AS status,
       state.method AS payment_method,
       created_at,
       coalesce(changed_at, updated_at) AS updated_at
FROM source_orders JOIN outcomes USING (order_id)
