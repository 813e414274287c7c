-- The records of the orders topic, decoded.
SELECT *, @order_fields
FROM (@changes)
WHERE topic = 'ecommerce.ecommerce.orders'
