WITH versions AS (
    SELECT * FROM (@order_records)
    WHERE order_id IS NOT NULL AND change_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, change_ms
                               ORDER BY record_partition DESC, record_offset DESC) = 1
)
SELECT p.record_partition, p.record_offset, p.payment_id, p.order_id, p.amount,
       if(o.deleted, NULL, o.change_ms) AS order_change_ms,
       if(o.deleted, NULL, o.status) AS order_status,
       if(o.deleted, NULL, o.total_amount) AS order_total
FROM (@payment_records) p
ASOF LEFT JOIN versions o ON o.order_id = p.order_id AND p.change_ms >= o.change_ms
WHERE p.payment_id IS NOT NULL AND p.change_ms IS NOT NULL
