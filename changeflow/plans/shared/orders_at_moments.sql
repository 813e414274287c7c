-- The orders table just before each `as_of` of a table `moments`.
WITH decisive AS (
    SELECT * FROM moments JOIN (@order_events) ON ts_ms < epoch_ms(as_of)
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY log_seq DESC) = 1
)
SELECT as_of, new.* FROM decisive WHERE op <> 'd'
UNION ALL
SELECT * FROM (SELECT unnest((SELECT list(as_of) FROM moments)) AS as_of, * FROM base_orders)
ANTI JOIN decisive USING (as_of, order_id)
