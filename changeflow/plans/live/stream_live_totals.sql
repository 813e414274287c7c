WITH events AS (
    @order_events
), images AS (
    SELECT 1::BIGINT AS sign, * FROM base_orders
    UNION ALL
    SELECT 1, after_row.* FROM events WHERE op IN ('c', 'u') AND after_row IS NOT NULL
    UNION ALL
    SELECT -1, before_row.* FROM events WHERE op IN ('u', 'd') AND before_row IS NOT NULL
)
SELECT product_id, status,
       CAST(sum(sign) AS BIGINT) AS order_count,
       CAST(coalesce(sum(sign * quantity), 0) AS BIGINT) AS units,
       coalesce(sum(sign * total_amount), 0) AS amount
FROM images
GROUP BY product_id, status
HAVING order_count <> 0 OR units <> 0 OR amount <> 0
