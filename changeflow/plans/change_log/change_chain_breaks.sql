WITH events AS (
    SELECT e.*, lag(log_seq) OVER in_order AS previous_log_seq,
           if(previous_log_seq IS NULL, dumped, lag(if(op = 'd', NULL, new)) OVER in_order) AS state
    FROM (@order_events) e
    LEFT JOIN (SELECT order_id, dumped FROM base_orders dumped) USING (order_id)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY log_seq)
)
SELECT log_seq, order_id, op,
       CASE WHEN op = 'c' THEN if(state IS NOT NULL, 'missing_delete', NULL)
            WHEN state IS NULL THEN 'missing_create'
            WHEN state IS DISTINCT FROM if(op = 'r', new, old) THEN 'image_mismatch' END AS problem,
       previous_log_seq
FROM events
WHERE problem IS NOT NULL
