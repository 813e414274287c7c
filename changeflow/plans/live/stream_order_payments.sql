WITH orders AS (
    SELECT DISTINCT order_id, created_at
    FROM (@order_records)
    WHERE op = 'c' AND order_id IS NOT NULL AND created_at IS NOT NULL
), payments AS (
    SELECT DISTINCT payment_id, order_id, amount, paid_at
    FROM (@payment_records)
    WHERE outcome = 'approved' AND payment_id IS NOT NULL
)
SELECT o.order_id, created_at, payment_id, amount, paid_at
FROM orders o
LEFT JOIN payments p
    ON p.order_id = o.order_id AND paid_at BETWEEN created_at AND created_at + INTERVAL 1 HOUR
