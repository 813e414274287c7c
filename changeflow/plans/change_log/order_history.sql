WITH steps AS (
    SELECT order_id, NULL AS log_seq, TIMESTAMP '2025-06-01' AS valid_from,
           struct_pack(quantity, price, status, payment_method) AS state
    FROM base_orders
    UNION ALL
    SELECT order_id, log_seq, epoch_ms(ts_ms),
           if(op = 'd', NULL, {'quantity': new.quantity, 'price': new.price, 'status': new.status,
                               'payment_method': new.payment_method})
    FROM (@order_events)
), changes AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY log_seq NULLS FIRST)
), versions AS (
    SELECT *, count(state) OVER in_order AS version_no, lead(valid_from) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY order_id ORDER BY log_seq NULLS FIRST)
)
SELECT order_id, version_no, state.*, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
WHERE state IS NOT NULL
